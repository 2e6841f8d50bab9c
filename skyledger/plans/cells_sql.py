"""DuckDB reference SQL for the queries on the cell table."""

from skyledger.plans.catalog_sql import MERGE_STATION_UPDATES
from skyledger.plans.expressions_sql import (
    DATE_TEXT,
    IN_AREA,
    IS_NAME_CELL,
    IS_TEMP_CELL,
    live_cells,
    parse_number,
    location_key,
)
from skyledger.plans.readings_sql import ENRICH_OBSERVATIONS

_KEY_UP_TO_YEAR = r"[+-]\d{3}\.\d{4}\|[+-]\d{3}\.\d{4}\|\d{4}"
_WELL_FORMED = rf"regexp_full_match(row_key, '{_KEY_UP_TO_YEAR}-\d\d-\d\d')"
_NUMBER = parse_number("value_text", "DOUBLE")

GEO_DATE_ROW_KEY = f"""
    SELECT {location_key()} || '|' || {DATE_TEXT} AS row_key, station_id, mean_temp FROM ({ENRICH_OBSERVATIONS})"""

LATEST_CELLS = live_cells("SELECT * FROM stored_cells")

CELL_REVISIONS = """
    SELECT row_key, family, qualifier, ts_ms, lag(ts_ms) OVER history AS previous_ts_ms,
        lag(text) OVER history AS old_text, text AS new_text
    FROM (
        SELECT *, try(decode(value)) AS text
        FROM (SELECT row_key, family, qualifier, ts_ms, max(value) AS value FROM stored_cells GROUP BY ALL)
    )
    WINDOW history AS (PARTITION BY row_key, family, qualifier ORDER BY ts_ms)
    QUALIFY value <> lag(value) OVER history"""


def cells_to_records_sql(live_cells_query: str) -> str:
    """Build SQL that pivots the cells returned by ``live_cells_query`` into typed records."""
    return f"""
        WITH live AS MATERIALIZED (SELECT * FROM ({live_cells_query}) WHERE {_WELL_FORMED}),
        temps AS (SELECT row_key, {_NUMBER} AS mean_temp, ts_ms FROM live WHERE {IS_TEMP_CELL}),
        names AS (SELECT row_key, value_text AS name FROM live WHERE {IS_NAME_CELL})
        SELECT row_key, row_key[1:19] AS place, row_key[1:9]::DOUBLE AS lat, row_key[11:19]::DOUBLE AS lon,
            row_key[21:24]::INT AS year, row_key[26:27]::INT AS month, row_key[29:30]::INT AS day,
            name, mean_temp, ts_ms
        FROM temps LEFT JOIN names USING (row_key) WHERE mean_temp IS NOT NULL"""


CELLS_TO_RECORDS = cells_to_records_sql(LATEST_CELLS)

AGGREGATE_BY_LOCATION = f"""
    WITH temps AS (SELECT row_key[1:19] AS place, {_NUMBER} AS temp FROM ({LATEST_CELLS}) WHERE {IS_TEMP_CELL})
    SELECT place, count(temp) AS readings, count(*) - count(temp) AS bad_values,
        min(temp) AS min_temp, max(temp) AS max_temp
    FROM temps GROUP BY place"""

BATCH_PREFIX_SCANS = f"""
    SELECT scan_id, count(row_key) AS records, count(DISTINCT place) AS places, min(row_key) AS first_key,
        max(row_key) AS last_key, min(mean_temp) AS min_temp, max(mean_temp) AS max_temp
    FROM key_scans LEFT JOIN ({CELLS_TO_RECORDS}) ON starts_with(row_key, key_prefix) GROUP BY scan_id"""

AREA_MONTHS_FROM_CELLS = f"""
    WITH records AS (SELECT * REPLACE (lat::FLOAT AS lat, lon::FLOAT AS lon) FROM ({CELLS_TO_RECORDS}))
    SELECT area_id, year, month, count(*) AS records, count(DISTINCT place) AS places,
        avg(mean_temp) AS avg_temp, min(mean_temp) AS min_temp, max(mean_temp) AS max_temp
    FROM target_areas JOIN records ON {IN_AREA} GROUP BY ALL"""

CELL_TABLE_AUDIT = rf"""
    WITH live AS MATERIALIZED ({LATEST_CELLS}),
    keys AS (SELECT row_key, max(ts_ms) AS newest_ts_ms FROM live GROUP BY row_key),
    problems AS (
        SELECT row_key,
            CASE WHEN regexp_full_match(row_key, '{_KEY_UP_TO_YEAR}-\d\d\d\d-\d\d') AND row_key[21:24] = row_key[26:29]
                THEN 'year_as_month' ELSE 'bad_key' END AS problem
        FROM keys WHERE NOT {_WELL_FORMED}
        UNION SELECT row_key, 'missing_name' FROM live GROUP BY row_key HAVING NOT bool_or({IS_NAME_CELL})
        UNION SELECT row_key, 'missing_temp' FROM live GROUP BY row_key HAVING NOT bool_or({IS_TEMP_CELL})
        UNION SELECT row_key, 'bad_name' FROM live WHERE {IS_NAME_CELL} AND value_text IS NULL
        UNION SELECT row_key, 'bad_temp' FROM live WHERE {IS_TEMP_CELL} AND {_NUMBER} IS NULL
        UNION SELECT row_key, 'unknown_column' FROM live WHERE NOT {IS_NAME_CELL} AND NOT {IS_TEMP_CELL}
    )
    SELECT * FROM problems JOIN keys USING (row_key)"""

RECONCILE_SINKS = f"""
    WITH cells AS (
        SELECT {{name: name, year: year::BIGINT, month: month::BIGINT, day: day::BIGINT}} AS key,
            list(mean_temp) AS ours
        FROM ({CELLS_TO_RECORDS}) GROUP BY key
    ), warehouse AS (
        SELECT {{name: stationname, year: year, month: month, day: day}} AS key, list(meantemp) AS theirs
        FROM stored_temps GROUP BY key
    ), compared AS (
        SELECT key, coalesce(len(ours), 0) AS cell_records, coalesce(len(theirs), 0) AS warehouse_rows,
            CASE WHEN theirs IS NULL THEN 'only_cells' WHEN ours IS NULL THEN 'only_warehouse'
                 WHEN NOT list_has_all(theirs, ours) THEN 'value_differs'
                 WHEN len(ours) <> len(theirs) THEN 'count_differs' END AS status
        FROM cells FULL JOIN warehouse USING (key)
    )
    SELECT unnest(key), cell_records, warehouse_rows, status FROM compared WHERE status IS NOT NULL"""

ROW_KEY_COLLISIONS = f"""
    SELECT row_key, count(*) AS readings, count(DISTINCT station_id) AS stations, count(DISTINCT mean_temp) AS temps,
        min(mean_temp) AS min_temp, max(mean_temp) AS max_temp,
        CASE WHEN stations > 1 THEN 'shared_place' WHEN temps > 1 THEN 'conflict' ELSE 'repeat' END AS kind
    FROM ({GEO_DATE_ROW_KEY}) GROUP BY row_key HAVING count(*) > 1"""

REKEY_MOVED_STATIONS = f"""
    WITH keyed AS (
        SELECT station_id, {location_key("e.lat", "e.lon")} || '|' || {DATE_TEXT} AS old_key,
            {location_key("m.lat", "m.lon")} || '|' || {DATE_TEXT} AS new_key, count(*) AS readings
        FROM ({ENRICH_OBSERVATIONS}) e JOIN ({MERGE_STATION_UPDATES}) m USING (station_id) GROUP BY ALL
    )
    SELECT *, old_key IN (SELECT new_key FROM keyed) AS still_used FROM keyed WHERE old_key <> new_key"""

APPROX_HOT_PLACES = """
    SELECT row_key[1:19] AS place, count(*) AS writes FROM stored_cells
    GROUP BY place HAVING 100 * count(*) >= (SELECT count(*) FROM stored_cells)"""

APPROX_KEY_SPLITS = f"""
    WITH ranked AS (SELECT row_key, row_number() OVER (ORDER BY row_key) AS position FROM ({GEO_DATE_ROW_KEY})),
    cuts AS (
        SELECT range::INT AS split_no, ((SELECT count(*) FROM ranked) * range + 31) // 32 AS position FROM range(1, 32)
    )
    SELECT split_no, row_key AS split_key FROM cuts JOIN ranked USING (position)"""
