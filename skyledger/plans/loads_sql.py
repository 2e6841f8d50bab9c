"""DuckDB reference queries for cross-checking the output of the load and maintenance jobs."""

from skyledger.plans.catalog_sql import (
    MERGE_STATION_UPDATES,
    STATION_LOOKUP,
    STATION_REJECTS,
)
from skyledger.plans.cells_sql import cells_to_records_sql
from skyledger.plans.expressions_sql import (
    IS_TEMP_CELL,
    IS_USABLE,
    readings_to_cells_sql,
    live_cells,
)
from skyledger.plans.readings_sql import (
    ENRICH_OBSERVATIONS,
    RUN_METRICS,
    UNMATCHED_OBSERVATIONS,
)

_NEW_CELLS = readings_to_cells_sql(ENRICH_OBSERVATIONS, "1325376000000")

TO_WIDE_COLUMN_CELLS = f"SELECT row_key, family, qualifier, ts_ms, decode(value) AS value_text FROM ({_NEW_CELLS})"

PUBLISH_CELL_TABLE = live_cells(
    f"SELECT * FROM stored_cells UNION ALL BY NAME SELECT * FROM ({_NEW_CELLS})"
)

CELL_LOAD_CONFLICTS = f"""
    WITH old AS (
        SELECT * FROM stored_cells
        QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts_ms DESC, value DESC) = 1
    ), new AS (SELECT row_key, family, qualifier, ts_ms, max(value) AS value FROM ({_NEW_CELLS}) GROUP BY ALL)
    SELECT row_key, family, qualifier,
        if(new.ts_ms > old.ts_ms OR (new.ts_ms = old.ts_ms AND new.value > old.value), 'overwrites', 'hidden')
            AS effect,
        old.ts_ms AS stored_ts_ms, try(decode(old.value)) AS stored_text, decode(new.value) AS new_text
    FROM old JOIN new USING (row_key, family, qualifier) WHERE old.value <> new.value"""

TO_WAREHOUSE_ROWS = f"""
    SELECT name AS stationName, year::BIGINT AS year, month::BIGINT AS month, day::BIGINT AS day,
        mean_temp::VARCHAR::DOUBLE AS meanTemp
    FROM ({ENRICH_OBSERVATIONS})"""

PUBLISH_WAREHOUSE_TABLE = TO_WAREHOUSE_ROWS

PUBLISH_NAMED_WAREHOUSE = f"""
    SELECT load_no, stationName, year, count(*) AS readings, min(meanTemp) AS min_temp, max(meanTemp) AS max_temp
    FROM (SELECT 2 AS load_no, * FROM ({TO_WAREHOUSE_ROWS}) UNION ALL SELECT 1, * FROM stored_temps) GROUP BY ALL"""

FAN_OUT = f"""
    SELECT 'cells' AS output, * FROM ({TO_WIDE_COLUMN_CELLS})
    UNION ALL BY NAME SELECT 'warehouse' AS output, * FROM ({TO_WAREHOUSE_ROWS})
    UNION ALL BY NAME
    SELECT 'metrics' AS output, unnest(['unmatched_rows', 'min_temp', 'max_temp']) AS metric,
        unnest([unmatched_rows::DOUBLE, min_temp, max_temp]) AS metric_value
    FROM ({RUN_METRICS})"""

BACKFILL_WAREHOUSE_YEAR = f"""
    SELECT * FROM ({TO_WAREHOUSE_ROWS}) WHERE year = 2007
    UNION ALL
    SELECT stationname, year, month, day, meantemp FROM stored_temps WHERE year IS DISTINCT FROM 2007"""

WEATHER_ETL = f"""
    SELECT (SELECT count(*) FROM ({STATION_REJECTS})) AS rejected_lines,
        (SELECT count(*) FROM ({STATION_LOOKUP})) AS stations, rejected_rows, unmatched_rows, min_temp, max_temp,
        (SELECT count(*) FROM ({ENRICH_OBSERVATIONS})) AS warehouse_rows,
        (SELECT count(*) FROM ({PUBLISH_CELL_TABLE})) AS live_cells
    FROM ({RUN_METRICS})"""

WEATHER_ETL_RESTART = f"""
    WITH warehouse AS (SELECT year, month, count(*) AS total FROM ({ENRICH_OBSERVATIONS}) GROUP BY ALL),
    records AS (
        SELECT year, month, count(*) AS total, count(*) FILTER (ts_ms = 1325376000000) AS new
        FROM ({cells_to_records_sql(PUBLISH_CELL_TABLE)}) GROUP BY ALL
    )
    SELECT year, month, coalesce(warehouse.total, 0) AS warehouse_rows, coalesce(records.total, 0) AS cell_records,
        coalesce(records.new, 0) AS new_records
    FROM warehouse FULL JOIN records USING (year, month)"""

CELLS_AS_OF = f"""
    WITH later AS (SELECT DISTINCT row_key, family, qualifier FROM stored_cells WHERE ts_ms > 1165112100000)
    SELECT earlier.*, later.row_key IS NOT NULL AS superseded
    FROM ({live_cells("SELECT * FROM stored_cells WHERE ts_ms <= 1165112100000")}) earlier
    LEFT JOIN later USING (row_key, family, qualifier)"""

COMPACT_CELL_TABLE = """
    SELECT row_key, family, qualifier, ts_ms, try(decode(value)) AS value_text, octet_length(value)::INT AS value_bytes
    FROM (SELECT row_key, family, qualifier, ts_ms, max(value) AS value FROM stored_cells GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts_ms DESC) <= 2"""

REPAIR_CELL_TABLE = live_cells(
    rf"""
    WITH cells AS (
        SELECT * REPLACE (replace(row_key, ',', '.') AS row_key), try(decode(value)) AS text FROM stored_cells
    )
    SELECT row_key, family, qualifier, ts_ms,
        CASE WHEN {IS_TEMP_CELL} AND regexp_full_match(text, '[+-]?\d+,(\d\d?|\d\d\d\d+)')
            THEN encode(replace(text, ',', '.')) ELSE value END AS value
    FROM cells WHERE regexp_full_match(row_key, '([+-]\d\d\d\.\d\d\d\d\|){{2}}\d\d\d\d-\d\d-\d\d')"""
)

RECOVER_UNMATCHED = f"""
    SELECT station_id, year, month, day, mean_temp, name, lat, lon
    FROM ({UNMATCHED_OBSERVATIONS}) JOIN ({MERGE_STATION_UPDATES}) USING (station_id)"""

MERGE_OBSERVATION_FEED = f"""
    WITH candidates AS (
        SELECT station_number, coalesce(wban_number, 99999) AS wban_number, year::INT AS year, month::INT AS month,
            day::INT AS day, mean_temp, min_temperature, max_temperature, message_id, sent_at
        FROM (SELECT * FROM observations UNION ALL BY NAME SELECT * FROM observation_feed) WHERE {IS_USABLE}
    )
    SELECT * EXCLUDE (sent_at) FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY station_number, wban_number, year, month, day
        ORDER BY sent_at DESC NULLS LAST, message_id DESC, mean_temp DESC,
            max_temperature DESC NULLS LAST, min_temperature DESC NULLS LAST) = 1"""

REFRESH_MONTHLY_SUMMARY = f"""
    SELECT station_number, year, month, count(*) AS site_days, avg(mean_temp) AS avg_temp,
        min(mean_temp) AS min_temp, max(mean_temp) AS max_temp, count(message_id) > 0 AS refreshed
    FROM ({MERGE_OBSERVATION_FEED}) GROUP BY ALL"""
