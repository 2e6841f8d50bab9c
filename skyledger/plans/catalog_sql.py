"""DuckDB reference SQL for the queries on the station catalog."""

from skyledger.plans.expressions_sql import (
    IN_DEFAULT_BOX,
    HAS_VALID_COORDINATES,
    distance,
    parse_number,
    location_key,
)


def _validated_lines_sql(table: str) -> str:
    return f"""
        WITH split AS (
            SELECT *, string_split(rtrim(line, ','), ',') AS f FROM {table} WHERE NOT starts_with(line, '"USAF')
        ), unwrapped AS (
            SELECT *, f[1][2:-2] AS station_id, f[3][2:-2] AS name, f[7][2:-2] AS lat_text, f[8][2:-2] AS lon_text
            FROM split
        )
        SELECT *, {parse_number("lat_text")} AS lat, {parse_number("lon_text")} AS lon,
            CASE WHEN len(f) <> 11 THEN 'field_count'
                 WHEN length(f[1]) < 2 OR length(f[3]) < 2 THEN 'short_field'
                 WHEN '""' IN (f[7], f[8]) THEN 'missing_coord'
                 WHEN lat IS NULL OR lon IS NULL THEN 'bad_number' END AS reason
        FROM unwrapped"""


_LINES = _validated_lines_sql("station_lines")

SCAN_TEXT_LINES = "SELECT line FROM station_lines"

DROP_HEADER_LINES = (
    """SELECT line FROM station_lines WHERE NOT starts_with(line, '"USAF')"""
)

SPLIT_FIXED_ARITY = f"""
    SELECT f[1] AS station_id, f[2] AS wban_number, f[3] AS name, f[4] AS country, f[5] AS district, f[6] AS call_sign,
        f[7] AS lat, f[8] AS lon, f[9] AS elevation_m, f[10] AS opened, f[11] AS closed
    FROM ({_LINES}) WHERE len(f) = 11"""

EXTRACT_UNQUOTED_FIELDS = f"""
    SELECT station_id, name, lat_text, lon_text FROM ({_LINES})
    WHERE reason IS NULL OR reason IN ('missing_coord', 'bad_number')"""

DROP_MISSING_COORDINATES = f"""
    SELECT station_id, name, lat_text, lon_text FROM ({_LINES}) WHERE reason IS NULL OR reason = 'bad_number'"""

CAST_COORDINATES = f"SELECT station_id, name, lat_text, lon_text, lat, lon FROM ({_LINES}) WHERE reason IS NULL"

INGEST_STATIONS = (
    f"SELECT station_id, name, lat, lon FROM ({_LINES}) WHERE reason IS NULL"
)

STATION_REJECTS = f"SELECT line, reason FROM ({_LINES}) WHERE reason IS NOT NULL"

STATION_LOOKUP = f"""
    SELECT * FROM ({INGEST_STATIONS})
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY name DESC, lat DESC, lon DESC) = 1"""

STATION_LABELS = f"SELECT station_id, name || ': ' || {location_key()} AS label FROM ({STATION_LOOKUP})"

_CSV_FIELD = '("(?:[^"]|"")*"|[^,"]*)'


def _csv_date(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{8}}') AND NOT starts_with({text}, '0000')
        THEN try_strptime({text}, '%Y%m%d')::DATE END"""


INGEST_STATIONS_QUOTED = rf"""
    WITH split AS (
        SELECT list_transform(
            regexp_extract_all(rtrim(line, ',') || ',', '{_CSV_FIELD},', 1),
            lambda text: CASE WHEN starts_with(text, '"') THEN replace(text[2:-2], '""', '"') ELSE text END) AS f
        FROM ({DROP_HEADER_LINES})
        WHERE regexp_full_match(rtrim(line, ','), '{_CSV_FIELD}(,{_CSV_FIELD}){{10}}')
    )
    SELECT f[1] AS station_id, CASE WHEN regexp_full_match(f[2], '\d{{1,18}}') THEN f[2]::BIGINT END AS wban_number,
        f[3] AS name, f[4] AS country, {parse_number("f[7]")} AS lat, {parse_number("f[8]")} AS lon,
        {parse_number("f[9]")} AS elevation_m, {_csv_date("f[10]")} AS opened, {_csv_date("f[11]")} AS closed
    FROM split WHERE station_id <> '' AND lat IS NOT NULL AND lon IS NOT NULL"""

STATION_ID_CONFLICTS = f"""
    WITH kept AS (SELECT station_id, name AS kept_name, lat AS kept_lat, lon AS kept_lon FROM ({STATION_LOOKUP}))
    SELECT station_id, count(*) AS lines, count(DISTINCT name) AS names, count(DISTINCT (lat, lon)) AS positions,
        kept_name,
        CASE WHEN bool_and({HAS_VALID_COORDINATES}) THEN max(try({distance("kept_lat", "kept_lon", "lat", "lon")})) END
            AS max_shift_m,
        count(DISTINCT {IN_DEFAULT_BOX}) = 2 AS straddles_box
    FROM ({INGEST_STATIONS}) JOIN kept USING (station_id)
    GROUP BY station_id, kept_name HAVING count(DISTINCT (name, lat, lon)) > 1"""

_UPDATES = f"""
    SELECT station_id, name, lat, lon, issued_at, update_id FROM ({_validated_lines_sql("station_updates")})
    WHERE reason IS NULL"""

MERGE_STATION_UPDATES = f"""
    WITH latest AS (
        SELECT * FROM ({_UPDATES})
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY issued_at DESC, update_id DESC) = 1
    )
    SELECT station_id, coalesce(u.name, s.name) AS name, coalesce(u.lat, s.lat) AS lat, coalesce(u.lon, s.lon) AS lon,
        update_id,
        CASE WHEN s.name IS NULL THEN 'inserted'
             WHEN u.name <> s.name OR u.lat <> s.lat OR u.lon <> s.lon THEN 'updated' ELSE 'unchanged' END AS change
    FROM ({STATION_LOOKUP}) s FULL JOIN latest u USING (station_id)"""

STATION_VERSIONS = f"""
    WITH records AS (
        SELECT *, NULL::TIMESTAMP AS valid_from FROM ({STATION_LOOKUP})
        UNION ALL
        (SELECT station_id, name, lat, lon, make_timestamp(epoch_us(issued_at)) FROM ({_UPDATES})
         QUALIFY row_number() OVER (PARTITION BY station_id, issued_at ORDER BY update_id DESC) = 1)
    ), changes AS (
        SELECT * FROM records
        QUALIFY (name, lat, lon) IS DISTINCT FROM
            lag((name, lat, lon)) OVER (PARTITION BY station_id ORDER BY valid_from NULLS FIRST)
    )
    SELECT station_id, (row_number() OVER in_order)::INT AS version, name, lat, lon, valid_from,
        lead(valid_from) OVER in_order AS valid_to
    FROM changes WINDOW in_order AS (PARTITION BY station_id ORDER BY valid_from NULLS FIRST)"""

MAPPED_STATIONS = f"""
    SELECT *, CASE WHEN lat = 90 THEN 89 ELSE floor(lat)::INT END AS grid_lat,
        CASE WHEN lon = 180 THEN -180 ELSE floor(lon)::INT END AS grid_lon
    FROM ({STATION_LOOKUP}) WHERE {HAS_VALID_COORDINATES}"""

STATION_DISTANCES = f"""
    WITH mapped AS ({MAPPED_STATIONS})
    SELECT a.station_id, b.station_id AS neighbour_id, {distance("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_m
    FROM mapped a JOIN mapped b ON a.station_id <> b.station_id"""

STATION_NEIGHBOURS = f"""
    SELECT station_id,
        (row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id))::INT AS neighbour_rank,
        neighbour_id, distance_m
    FROM ({STATION_DISTANCES}) QUALIFY neighbour_rank <= 5"""

COLOCATED_STATION_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM ({STATION_DISTANCES}) WHERE distance_m <= 500),
    reachable AS (
        SELECT station_id, station_id AS other_id FROM ({MAPPED_STATIONS})
        UNION
        SELECT r.station_id, l.neighbour_id FROM reachable r JOIN links l ON r.other_id = l.station_id
    )
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT station_id, min(other_id) AS group_id FROM reachable GROUP BY station_id)"""
