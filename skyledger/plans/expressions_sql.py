"""SQL expressions shared by the DuckDB reference queries.

The reference queries implement the definitions as directly as possible, using cross joins where that is
simplest. They are intended for small datasets and share no logic with the Spark jobs.
"""

IS_USABLE = """coalesce(
    station_number IS NOT NULL AND try_cast(year AS INT) IS NOT NULL AND try_cast(month AS INT) IS NOT NULL
    AND try_cast(day AS INT) IS NOT NULL AND isfinite(try_cast(mean_temp AS FLOAT)), false)"""

CALENDAR_DATE = (
    "CASE WHEN year BETWEEN 1900 AND 2099 THEN try(make_date(year, month, day)) END"
)

IS_VALID = f"coalesce(station_number IS NOT NULL AND {CALENDAR_DATE} IS NOT NULL AND mean_temp BETWEEN -150 AND 150, false)"

HAS_VALID_COORDINATES = "(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)"

IN_DEFAULT_BOX = """(
    lat::DOUBLE > 39.753875732421875e0 AND lat::DOUBLE < 41.753875732421875e0
    AND lon::DOUBLE > -74.9787750244140625e0 AND lon::DOUBLE < -72.9787750244140625e0)"""

IN_AREA = """(
    isfinite(center_lat) AND isfinite(center_lon) AND isfinite(half_width)
    AND lat > center_lat::FLOAT - half_width::FLOAT AND lat < center_lat::FLOAT + half_width::FLOAT
    AND lon > center_lon::FLOAT - half_width::FLOAT AND lon < center_lon::FLOAT + half_width::FLOAT)"""

DATE_TEXT = "printf('%04d-%02d-%02d', year, month, day)"

IS_NAME_CELL = "(family = 'location' AND qualifier = 'Station Name')"
IS_TEMP_CELL = "(family = 'weather' AND qualifier = 'mean_temp')"


def padded_id(column: str = "station_number") -> str:
    return f"lpad({column}::VARCHAR, greatest(6, length({column}::VARCHAR))::INT, '0')"


def parse_number(text: str, sql_type: str = "FLOAT") -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(try_cast({text} AS {sql_type})) THEN try_cast({text} AS {sql_type}) END"""


def location_key(lat: str = "lat", lon: str = "lon") -> str:
    return (
        f"printf('%+09.4f|%+09.4f', round({lat}::DOUBLE, 4), round({lon}::DOUBLE, 4))"
    )


def format_float(value: str) -> str:
    return rf"""CASE WHEN {value} = 0 OR (abs({value})::DOUBLE >= 1e-3 AND abs({value}) < 1e7) THEN {value}::VARCHAR
        ELSE regexp_replace(printf('%.8E', {value}::VARCHAR::DOUBLE), '(\.\d+?)0*E\+?(-?)0*', '\1E\2') END"""


def distance(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return f"""round(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians({lat_b}::DOUBLE - {lat_a}::DOUBLE) / 2), 2)
        + cos(radians({lat_a}::DOUBLE)) * cos(radians({lat_b}::DOUBLE))
        * pow(sin(radians({lon_b}::DOUBLE - {lon_a}::DOUBLE) / 2), 2)))))::BIGINT"""


def live_cells(cells_query: str) -> str:
    """Build SQL that selects the latest version of each cell in ``cells_query``, decoded as text."""
    return f"""
        SELECT row_key, family, qualifier, ts_ms, try(decode(value)) AS value_text FROM ({cells_query})
        QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts_ms DESC, value DESC) = 1"""


def readings_to_cells_sql(readings_query: str, ts_ms: str) -> str:
    """Build SQL that converts each enriched reading in ``readings_query`` to station name and temperature cells."""
    return f"""
        WITH keyed AS (
            SELECT {location_key()} || '|' || {DATE_TEXT} AS row_key, {ts_ms}::BIGINT AS ts_ms, * FROM ({readings_query})
        )
        SELECT row_key, 'location' AS family, 'Station Name' AS qualifier, ts_ms, encode(name) AS value FROM keyed
        UNION ALL
        SELECT row_key, 'weather', 'mean_temp', ts_ms, encode({format_float("mean_temp")}) FROM keyed"""
