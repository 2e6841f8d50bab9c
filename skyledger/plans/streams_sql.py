"""DuckDB reference SQL for cross-checking the final results of the streaming jobs."""

from skyledger.plans.catalog_sql import (
    MAPPED_STATIONS,
    STATION_LOOKUP,
    STATION_VERSIONS,
)
from skyledger.plans.climate_sql import DAILY_SERIES
from skyledger.plans.expressions_sql import (
    IN_DEFAULT_BOX,
    CALENDAR_DATE,
    IS_USABLE,
    IS_VALID,
    readings_to_cells_sql,
    live_cells,
    padded_id,
)

_MESSAGES = f"""
    SELECT DISTINCT ON (message_id) * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at),
        {padded_id()} AS station_id, {CALENDAR_DATE} AS obs_date, {IS_USABLE} AS usable, {IS_VALID} AS valid
    FROM observation_feed"""

_READINGS = (
    f"SELECT * REPLACE (mean_temp::FLOAT AS mean_temp) FROM ({_MESSAGES}) WHERE usable"
)

_WITH_STATIONS = (
    f"SELECT * FROM ({_MESSAGES}) LEFT JOIN ({STATION_LOOKUP}) USING (station_id)"
)

_FAULTS = "count(*) FILTER (NOT usable) AS rejected, count(*) FILTER (usable AND name IS NULL) AS unmatched"

STREAM_PUBLISH_OUTPUTS = live_cells(
    readings_to_cells_sql(
        f"FROM ({_READINGS}) JOIN ({STATION_LOOKUP}) USING (station_id)",
        "floor(epoch_us(sent_at) / 1000)",
    )
)

STREAM_ENRICH_WITH_UPDATES = f"""
    SELECT message_id, m.station_id, mean_temp, name, lat, lon
    FROM ({_READINGS}) m LEFT JOIN ({STATION_VERSIONS}) v ON m.station_id = v.station_id
        AND sent_at >= coalesce(valid_from, TIMESTAMP '-infinity')
        AND sent_at < coalesce(valid_to, TIMESTAMP 'infinity')"""

STREAM_REGION_METRICS = f"""
    SELECT count(*) AS messages, {_FAULTS}, count(temp) AS box_readings, min(temp) AS min_temp, max(temp) AS max_temp
    FROM (
        SELECT *, CASE WHEN usable AND {IN_DEFAULT_BOX} THEN mean_temp::FLOAT::DOUBLE END AS temp
        FROM ({_WITH_STATIONS})
    )"""

STREAM_FEED_HEALTH = f"""
    SELECT window_start, count(*) AS messages, count(DISTINCT station_number) AS stations, {_FAULTS}
    FROM (
        SELECT *, time_bucket(INTERVAL 6 HOURS, sent_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
        FROM ({_WITH_STATIONS})
    ) GROUP BY window_start"""

STREAM_ROUTE_LATE_MESSAGES = f"""
    SELECT message_id, sent_at,
        CASE WHEN NOT valid THEN 'invalid' WHEN delay_days < 0 THEN 'future' WHEN delay_days > 3 THEN 'late'
             ELSE 'on_time' END AS route,
        delay_days
    FROM (SELECT *, CASE WHEN valid THEN (sent_at::DATE - obs_date)::INT END AS delay_days FROM ({_MESSAGES}))"""

STREAM_REPORTING_SESSIONS = f"""
    WITH paused AS (
        SELECT *,
            sent_at > lag(sent_at) OVER (PARTITION BY station_number ORDER BY sent_at) + INTERVAL 36 HOURS AS starts
        FROM ({_MESSAGES}) WHERE station_number IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY station_number ORDER BY sent_at) AS session FROM paused
    )
    SELECT station_number, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS messages
    FROM numbered GROUP BY station_number, session"""

STREAM_CURRENT_CONDITIONS = f"""
    SELECT station_id, name, obs_date, mean_temp, sent_at, message_id
    FROM ({_WITH_STATIONS}) WHERE valid AND obs_date <= sent_at::DATE
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY obs_date DESC, sent_at DESC, message_id DESC) = 1"""

STREAM_GRID_DAILY_TEMPS = f"""
    WITH standing AS (
        SELECT * FROM ({_MESSAGES}) JOIN ({MAPPED_STATIONS}) USING (station_id) WHERE valid
        QUALIFY row_number() OVER (
            PARTITION BY station_number, coalesce(wban_number, 99999), obs_date
            ORDER BY sent_at DESC, message_id DESC) = 1
    )
    SELECT obs_date, grid_lat, grid_lon, count(*) AS readings, avg(mean_temp) AS avg_temp,
        min(mean_temp) AS min_temp, max(mean_temp) AS max_temp
    FROM standing GROUP BY ALL"""

STREAM_RECORD_ALERTS = f"""
    WITH history AS (
        SELECT station_id, month(obs_date) AS month, min(mean_temp) AS low, max(mean_temp) AS high
        FROM ({DAILY_SERIES}) GROUP BY ALL HAVING count(*) >= 60
    )
    SELECT message_id, station_id, obs_date, mean_temp, if(mean_temp > high, 'high', 'low') AS kind,
        if(mean_temp > high, high, low) AS record_temp
    FROM ({_MESSAGES}) JOIN history USING (station_id, month) WHERE valid AND mean_temp NOT BETWEEN low AND high"""
