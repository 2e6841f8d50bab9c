"""DuckDB reference SQL for cross-checking the queries on the raw readings."""

from skyledger.plans.catalog_sql import (
    INGEST_STATIONS_QUOTED,
    STATION_LOOKUP,
    STATION_REJECTS,
)
from skyledger.plans.expressions_sql import (
    DATE_TEXT,
    IN_AREA,
    IN_DEFAULT_BOX,
    CALENDAR_DATE,
    IS_USABLE,
    parse_number,
    padded_id,
    location_key,
)

READING_COLUMNS = f"""
    {padded_id()} AS station_id, year::INT AS year, month::INT AS month, day::INT AS day,
    mean_temp::FLOAT AS mean_temp"""

SCAN_QUERY = """
    SELECT wban_number, station_number, year, month, day, mean_temp, min_temperature, max_temperature
    FROM observations"""

TYPE_OBSERVATIONS = f"SELECT {READING_COLUMNS} FROM observations WHERE {IS_USABLE}"

OBSERVATION_REJECTS = f"""
    SELECT *,
        CASE WHEN station_number IS NULL OR year IS NULL OR month IS NULL OR day IS NULL OR mean_temp IS NULL
                THEN 'null_field'
             WHEN least(year, month, day) < -2147483648 OR greatest(year, month, day) > 2147483647 THEN 'bad_integer'
             ELSE 'bad_number' END AS reason
    FROM ({SCAN_QUERY}) WHERE NOT {IS_USABLE}"""


def _json_integer(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN try_cast({text} AS INT) END"


INGEST_EXPORT_LINES = rf"""
    WITH parsed AS (
        SELECT line, CASE WHEN try(json_type(line)) = 'OBJECT'
            THEN json_extract_string(line, ['station_number', 'year', 'month', 'day', 'mean_temp']) END AS f
        FROM export_lines
    ), typed AS (
        SELECT line, CASE WHEN regexp_full_match(f[1], '\d+') THEN {padded_id("f[1]")} END AS station_id,
            {_json_integer("f[2]")} AS year, {_json_integer("f[3]")} AS month, {_json_integer("f[4]")} AS day,
            {parse_number("f[5]")} AS mean_temp,
            CASE WHEN f IS NULL THEN 'bad_json' WHEN list_count(f) < 5 THEN 'null_field'
                 WHEN station_id IS NULL OR year IS NULL OR month IS NULL OR day IS NULL OR mean_temp IS NULL
                    THEN 'bad_value' END AS reason
        FROM parsed
    )
    SELECT line, reason FROM typed WHERE reason IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM typed WHERE reason IS NULL"""

ENRICH_OBSERVATIONS = (
    f"SELECT * FROM ({TYPE_OBSERVATIONS}) JOIN ({STATION_LOOKUP}) USING (station_id)"
)

ENRICH_BY_SERVICE_PERIOD = f"""
    WITH readings AS (
        SELECT row_number() OVER () AS reading, {CALENDAR_DATE} AS obs_date, wban_number, {READING_COLUMNS}
        FROM observations WHERE {IS_USABLE}
    )
    SELECT r.station_id, r.wban_number, year, month, day, mean_temp,
        count(s.station_id) OVER (PARTITION BY reading) AS candidates, name, lat, lon
    FROM readings r LEFT JOIN ({INGEST_STATIONS_QUOTED}) s
        ON r.station_id = s.station_id AND r.wban_number = s.wban_number
        AND obs_date BETWEEN coalesce(opened, DATE '-infinity') AND coalesce(closed, DATE 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY reading ORDER BY opened DESC NULLS LAST, name DESC, lat DESC, lon DESC) = 1"""

UNMATCHED_OBSERVATIONS = f"SELECT * FROM ({TYPE_OBSERVATIONS}) ANTI JOIN ({STATION_LOOKUP}) USING (station_id)"

COUNT_UNMATCHED = f"SELECT count(*) AS unmatched_rows FROM ({UNMATCHED_OBSERVATIONS})"

UNMATCHED_STATION_CAUSES = f"""
    WITH lost AS (
        SELECT station_id, count(*) AS readings, min(year) AS first_year, max(year) AS last_year
        FROM ({UNMATCHED_OBSERVATIONS}) GROUP BY station_id
    )
    SELECT lost.*, count(line) AS rejected_lines, coalesce(min(reason), 'not_in_catalog') AS cause
    FROM lost LEFT JOIN ({STATION_REJECTS}) ON starts_with(line, '"' || station_id || '"') GROUP BY ALL"""

OBSERVATION_QUALITY_REPORT = f"""
    SELECT coalesce(year::VARCHAR, 'unknown') AS period, count(*) AS readings,
        count(*) FILTER (NOT {IS_USABLE}) AS rejected,
        count(*) FILTER ({IS_USABLE} AND station_id IS NULL) AS unmatched,
        count(*) FILTER ({CALENDAR_DATE} IS NULL) AS bad_dates,
        count(*) FILTER (mean_temp NOT BETWEEN -150 AND 150) AS implausible,
        count(*) FILTER (-150 <= max_temperature AND max_temperature < min_temperature AND min_temperature <= 150)
            AS swapped,
        count(*) - count(DISTINCT o) AS repeats
    FROM observations o LEFT JOIN ({STATION_LOOKUP}) ON station_id = {padded_id()} GROUP BY year"""

OBSERVATION_LABELS = f"""
    SELECT station_id,
        {DATE_TEXT} || printf(': %.2f @ ', round(mean_temp::DOUBLE, 2)) || name || ': ' || {location_key()} AS label
    FROM ({ENRICH_OBSERVATIONS})"""

FILTER_WITHIN_TOLERANCE = f"""
    SELECT * FROM ({ENRICH_OBSERVATIONS})
    WHERE lat::DOUBLE > 39.753875732421875e0 AND lat::DOUBLE < 41.753875732421875e0"""

FILTER_GEO_BOX = f"SELECT * FROM ({ENRICH_OBSERVATIONS}) WHERE {IN_DEFAULT_BOX}"

REGION_TEMP_EXTREMES = f"""
    SELECT count(*) AS readings, min(mean_temp)::DOUBLE AS min_temp, max(mean_temp)::DOUBLE AS max_temp
    FROM ({FILTER_GEO_BOX})"""

RUN_METRICS = f"""
    SELECT (SELECT count(*) FROM observations) AS source_rows,
        (SELECT count(*) FROM ({OBSERVATION_REJECTS})) AS rejected_rows, ({COUNT_UNMATCHED}) AS unmatched_rows,
        readings AS box_readings, min_temp, max_temp
    FROM ({REGION_TEMP_EXTREMES})"""

AREA_STATIONS = (
    f"SELECT area_id, station_id FROM target_areas JOIN ({STATION_LOOKUP}) ON {IN_AREA}"
)

AREA_TEMP_EXTREMES = f"""
    WITH inside AS (SELECT * FROM ({AREA_STATIONS}) JOIN ({TYPE_OBSERVATIONS}) USING (station_id))
    SELECT area_id, count(DISTINCT station_id) AS stations, count(station_id) AS readings,
        min(mean_temp)::DOUBLE AS min_temp, max(mean_temp)::DOUBLE AS max_temp
    FROM target_areas LEFT JOIN inside USING (area_id) GROUP BY area_id"""
