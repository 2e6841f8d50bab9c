"""DuckDB reference queries for cross-checking the daily series plans."""

from skyledger.plans.catalog_sql import (
    MAPPED_STATIONS,
    STATION_DISTANCES,
    STATION_LOOKUP,
)
from skyledger.plans.expressions_sql import (
    IN_DEFAULT_BOX,
    CALENDAR_DATE,
    IS_VALID,
    distance,
    padded_id,
)
from skyledger.plans.readings_sql import AREA_STATIONS

DAILY_SERIES = f"""
    WITH valid AS (
        SELECT {padded_id()} AS station_id, {CALENDAR_DATE} AS obs_date, mean_temp,
            CASE WHEN min_temperature BETWEEN -150 AND 150 THEN min_temperature END AS low,
            CASE WHEN max_temperature BETWEEN -150 AND 150 THEN max_temperature END AS high
        FROM observations WHERE {IS_VALID}
    ), cleaned AS (
        SELECT station_id, obs_date, mean_temp,
            if(low > high, NULL, low) AS min_temperature, if(low > high, NULL, high) AS max_temperature
        FROM valid
    )
    SELECT *, count(*) OVER (PARTITION BY station_id, obs_date) AS source_rows FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY station_id, obs_date
        ORDER BY mean_temp DESC, max_temperature DESC NULLS LAST, min_temperature DESC NULLS LAST) = 1"""

_DAYS = f"SELECT *, year(obs_date)::INT AS year, month(obs_date)::INT AS month FROM ({DAILY_SERIES})"

LOCATED_SERIES = f"""
    SELECT station_id, obs_date, mean_temp, name, lat, lon, grid_lat, grid_lon
    FROM ({DAILY_SERIES}) JOIN ({MAPPED_STATIONS}) USING (station_id)"""

_STEPS = f"""
    SELECT station_id, obs_date, mean_temp, lead(obs_date) OVER days - obs_date AS span,
        lead(mean_temp) OVER days AS next_temp
    FROM ({DAILY_SERIES}) WINDOW days AS (PARTITION BY station_id ORDER BY obs_date)"""

REPORTING_GAPS = f"""
    SELECT station_id, obs_date + 1 AS gap_start, obs_date + span::INT - 1 AS gap_end, span::INT - 1 AS missing_days
    FROM ({_STEPS}) WHERE span > 1"""

FILL_SHORT_GAPS = f"""
    WITH steps AS ({_STEPS})
    SELECT station_id, obs_date, mean_temp, false AS filled FROM steps
    UNION ALL
    SELECT station_id, obs_date + range::INT, (mean_temp * (span - range) + next_temp * range) / span, true
    FROM steps JOIN range(1, 4) ON range < span WHERE span <= 4"""

STATION_COVERAGE = f"""
    SELECT station_id, name, count(obs_date) AS days, min(obs_date) AS first_date, max(obs_date) AS last_date,
        count(obs_date) / (max(obs_date) - min(obs_date) + 1) AS completeness
    FROM ({STATION_LOOKUP}) FULL JOIN ({DAILY_SERIES}) USING (station_id) GROUP BY ALL"""

STATION_MONTHLY_SUMMARY = f"""
    SELECT station_id, year, month, count(*)::INT AS days, avg(mean_temp) AS avg_temp, min(min_temperature) AS lowest,
        max(max_temperature) AS highest, (count(*) FILTER (min_temperature <= 32))::INT AS frost_days,
        sum(greatest(65 - mean_temp, 0)) AS heating_degree_days, sum(greatest(mean_temp - 65, 0)) AS cooling_degree_days
    FROM ({_DAYS}) GROUP BY ALL"""

STATION_NORMALS = f"""
    SELECT station_id, month, count(*) AS days, count(DISTINCT year)::INT AS years, avg(mean_temp) AS avg_temp,
        stddev_samp(mean_temp) AS sd_temp,
        list_sort(list(mean_temp))[(count(*) * 10 + 99) // 100] AS p10,
        list_sort(list(mean_temp))[(count(*) * 50 + 99) // 100] AS p50,
        list_sort(list(mean_temp))[(count(*) * 90 + 99) // 100] AS p90
    FROM ({_DAYS}) GROUP BY station_id, month"""

_DAYS_WITH_NORMALS = (
    f"SELECT * FROM ({_DAYS}) JOIN ({STATION_NORMALS}) USING (station_id, month)"
)

DAILY_ANOMALIES = f"""
    SELECT station_id, obs_date, mean_temp, mean_temp - avg_temp AS anomaly,
        CASE WHEN sd_temp >= 1e-6 THEN anomaly / sd_temp END AS z_score
    FROM ({_DAYS_WITH_NORMALS})"""

STATION_TRENDS = f"""
    WITH used AS (
        SELECT *, (count(*) OVER (PARTITION BY station_id))::INT AS months
        FROM ({STATION_MONTHLY_SUMMARY}) WHERE days >= 20
    )
    SELECT station_id, a.months, count(*) AS pairs,
        10 * median((b.avg_temp - a.avg_temp) / (b.year - a.year)) AS trend_per_decade
    FROM used a JOIN used b USING (station_id, month) WHERE a.year < b.year GROUP BY ALL HAVING count(*) >= 12"""

SUSPECT_READINGS = f"""
    WITH days AS MATERIALIZED (SELECT station_id, obs_date, mean_temp FROM ({DAILY_SERIES})),
    compared AS (
        SELECT d.*, round(d.mean_temp - a.mean_temp, 6) AS rise, round(d.mean_temp - b.mean_temp, 6) AS fall,
            count(*) FILTER (d.mean_temp IS DISTINCT FROM a.mean_temp)
                OVER (PARTITION BY d.station_id ORDER BY d.obs_date) AS run
        FROM days d
        LEFT JOIN days a ON a.station_id = d.station_id AND a.obs_date = d.obs_date - 1
        LEFT JOIN days b ON b.station_id = d.station_id AND b.obs_date = d.obs_date + 1
    ), measured AS (SELECT *, (count(*) OVER (PARTITION BY station_id, run))::INT AS run_days FROM compared)
    SELECT station_id, obs_date, mean_temp, if(run_days >= 5, 'stuck', 'spike') AS flag, run_days
    FROM measured WHERE run_days >= 5 OR (rise > 25 AND fall > 25) OR (rise < -25 AND fall < -25)"""

RECORD_TEMPERATURES = f"""
    WITH days AS MATERIALIZED ({DAILY_SERIES}),
    running AS (
        SELECT *, count(*) OVER earlier AS history, max(mean_temp) OVER earlier AS high,
            min(mean_temp) OVER earlier AS low
        FROM days WINDOW earlier AS (
            PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ), broken AS (
        SELECT station_id, obs_date, if(mean_temp > high, 'high', 'low') AS kind, mean_temp,
            if(mean_temp > high, high, low) AS previous_temp
        FROM running WHERE history >= 365 AND mean_temp NOT BETWEEN low AND high
    ), firsts AS (SELECT station_id, mean_temp AS previous_temp, min(obs_date) AS previous_date FROM days GROUP BY ALL)
    SELECT * FROM broken JOIN firsts USING (station_id, previous_temp)"""

TEMPERATURE_SPELLS = f"""
    WITH unusual AS (
        SELECT *, if(mean_temp > p90, 'warm', 'cold') AS kind FROM ({_DAYS_WITH_NORMALS})
        WHERE mean_temp NOT BETWEEN p10 AND p90
    ), runs AS (
        SELECT *, obs_date - (row_number() OVER (PARTITION BY station_id, kind ORDER BY obs_date))::INT AS run
        FROM unusual
    )
    SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, kind, count(*)::INT AS days,
        if(kind = 'warm', max(mean_temp), min(mean_temp)) AS peak_temp,
        first(obs_date ORDER BY if(kind = 'warm', -mean_temp, mean_temp), obs_date) AS peak_date
    FROM runs GROUP BY station_id, kind, run HAVING count(*) >= 3"""

_LOCATED_ANOMALIES = f"""
    SELECT *, year(obs_date) AS year FROM ({DAILY_ANOMALIES}) SEMI JOIN ({MAPPED_STATIONS}) USING (station_id)"""

NEIGHBOUR_CHECK = f"""
    WITH days AS MATERIALIZED ({_LOCATED_ANOMALIES}),
    active AS (SELECT DISTINCT station_id, year FROM days),
    nearest AS (
        SELECT d.station_id, neighbour_id, a.year FROM ({STATION_DISTANCES}) d
        JOIN active a ON a.station_id = d.station_id JOIN active b ON b.station_id = neighbour_id AND b.year = a.year
        WHERE distance_m <= 300000
        QUALIFY row_number() OVER (PARTITION BY d.station_id, a.year ORDER BY distance_m, neighbour_id) <= 5
    )
    SELECT own.station_id, own.obs_date, own.mean_temp, count(*)::INT AS neighbours,
        own.anomaly - median(other.anomaly) AS departure
    FROM days own JOIN nearest USING (station_id, year)
    JOIN days other ON other.station_id = neighbour_id AND other.obs_date = own.obs_date
    GROUP BY own.station_id, own.obs_date, own.mean_temp, own.anomaly
    HAVING count(*) >= 3 AND abs(round(departure, 6)) > 15"""

NEIGHBOUR_CORRELATION = f"""
    WITH days AS MATERIALIZED ({_LOCATED_ANOMALIES}),
    lasting AS (SELECT station_id FROM days GROUP BY station_id HAVING count(*) >= 365),
    nearest AS (
        SELECT * FROM ({STATION_DISTANCES}) WHERE station_id IN (FROM lasting) AND neighbour_id IN (FROM lasting)
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id) <= 5
    ), shared AS (
        SELECT own.station_id, neighbour_id, own.anomaly AS a, other.anomaly AS b
        FROM nearest JOIN days own USING (station_id)
        JOIN days other ON other.station_id = neighbour_id AND other.obs_date = own.obs_date
    )
    SELECT station_id, neighbour_id, distance_m, count(a) AS shared_days,
        CASE WHEN count(a) >= 30 AND max(a) - min(a) >= 1e-6 AND max(b) - min(b) >= 1e-6 THEN corr(a, b) END
            AS correlation
    FROM nearest LEFT JOIN shared USING (station_id, neighbour_id) GROUP BY station_id, neighbour_id, distance_m"""

REGION_DAILY_TEMPS = f"""
    WITH inside AS MATERIALIZED (SELECT * FROM ({LOCATED_SERIES}) WHERE {IN_DEFAULT_BOX}),
    calendar AS (
        SELECT unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date FROM inside
    ), days AS (
        SELECT obs_date, count(mean_temp) AS stations, avg(mean_temp) AS avg_temp, min(mean_temp) AS min_temp,
            max(mean_temp) AS max_temp
        FROM calendar LEFT JOIN inside USING (obs_date) GROUP BY obs_date
    )
    SELECT *, avg(avg_temp) OVER (ORDER BY obs_date ROWS 29 PRECEDING) AS avg_30d FROM days"""

INTERPOLATE_AREA_TEMPS = f"""
    WITH nearby AS MATERIALIZED (
        SELECT area_id, station_id, try({distance("center_lat", "center_lon", "lat", "lon")}) AS distance_m
        FROM target_areas JOIN ({MAPPED_STATIONS}) ON abs(center_lat) <= 90 AND abs(center_lon) <= 180
    ), taken AS (
        SELECT *, 1 / pow(greatest(distance_m, 1000), 2) AS weight
        FROM nearby JOIN ({DAILY_SERIES}) USING (station_id) WHERE distance_m <= 150000
        QUALIFY row_number() OVER (PARTITION BY area_id, obs_date ORDER BY distance_m, station_id) <= 4
    )
    SELECT area_id, obs_date, count(*)::INT AS stations, min(distance_m) AS nearest_m,
        sum(weight * mean_temp) / sum(weight) AS temp
    FROM taken GROUP BY area_id, obs_date"""

_BLENDING_PASSES = "".join(f""",
    levels_{iteration} AS MATERIALIZED (
        SELECT area_id, year, month, count(*) AS stations, avg(avg_temp - shift) AS level
        FROM data JOIN offsets_{iteration - 1} USING (area_id, station_id) GROUP BY ALL
    ), offsets_{iteration} AS (
        SELECT area_id, station_id, avg(avg_temp - level) AS shift
        FROM data JOIN levels_{iteration} USING (area_id, year, month) GROUP BY ALL
    )""" for iteration in range(1, 11))

BLEND_AREA_SERIES = f"""
    WITH data AS MATERIALIZED (
        SELECT * FROM ({AREA_STATIONS}) JOIN ({STATION_MONTHLY_SUMMARY}) USING (station_id) WHERE days >= 20
    ), offsets_0 AS (SELECT DISTINCT area_id, station_id, 0 AS shift FROM data){_BLENDING_PASSES}
    SELECT area_id, year, month, levels_1.stations, levels_1.level AS plain_temp, levels_10.level AS blended_temp
    FROM levels_1 JOIN levels_10 USING (area_id, year, month)"""

GRID_TIME_ROLLUP = f"""
    WITH in_cells AS (
        SELECT *, unnest([1, 10, 360]) AS cell_size,
            unnest([grid_lat, floor(grid_lat / 10)::INT * 10, -90]) AS cell_lat,
            unnest([grid_lon, floor(grid_lon / 10)::INT * 10, -180]) AS cell_lon
        FROM ({LOCATED_SERIES})
    ), in_periods AS (
        SELECT *, unnest([strftime(obs_date, '%Y-%m'), strftime(obs_date, '%Y'), 'all']) AS period FROM in_cells
    )
    SELECT cell_size, cell_lat, cell_lon, period, count(DISTINCT station_id) AS stations, count(*) AS station_days,
        avg(mean_temp) AS avg_temp, min(mean_temp) AS min_temp, max(mean_temp) AS max_temp
    FROM in_periods GROUP BY ALL"""

_RINGS = "".join(f""",
    filled_{ring} AS MATERIALIZED (
        FROM filled_{ring - 1}
        UNION ALL
        SELECT year, month, grid_lat, grid_lon, avg(temp), {ring}
        FROM (
            SELECT year, month, temp, grid_lat + unnest([1, -1, 0, 0]) AS grid_lat,
                (grid_lon + unnest([0, 0, 1, -1]) + 540) % 360 - 180 AS grid_lon
            FROM filled_{ring - 1}
        ) ANTI JOIN filled_{ring - 1} USING (year, month, grid_lat, grid_lon)
        WHERE grid_lat BETWEEN -90 AND 89 GROUP BY year, month, grid_lat, grid_lon
    )""" for ring in range(1, 6))

FILL_GRID_GAPS = f"""
    WITH filled_0 AS MATERIALIZED (
        SELECT year, month, grid_lat, grid_lon, avg(mean_temp) AS temp, 0 AS fill_round
        FROM ({_DAYS}) JOIN ({MAPPED_STATIONS}) USING (station_id) GROUP BY year, month, grid_lat, grid_lon
    ){_RINGS}
    SELECT * FROM filled_5"""

GLOBAL_ANOMALY_INDEX = f"""
    WITH station_means AS (
        SELECT year, month, floor(grid_lat / 5) * 5 AS south, floor(grid_lon / 5) AS column_number, station_id,
            avg(mean_temp - avg_temp) AS anomaly
        FROM ({_DAYS_WITH_NORMALS}) JOIN ({MAPPED_STATIONS}) USING (station_id) WHERE years >= 3 GROUP BY ALL
    ), cell_means AS (
        SELECT year, month, south, column_number, count(*) AS stations, avg(anomaly) AS anomaly
        FROM station_means GROUP BY ALL
    )
    SELECT year, month, count(*) AS cells, sum(stations)::BIGINT AS stations,
        weighted_avg(anomaly, cos(radians(south + 2.5))) AS anomaly
    FROM cell_means GROUP BY year, month"""

DAILY_HOTTEST_COLDEST = f"""
    SELECT obs_date, kind,
        (row_number() OVER (
            PARTITION BY obs_date, kind ORDER BY if(kind = 'hottest', -mean_temp, mean_temp), station_id))::INT
            AS temp_rank,
        station_id, name, lat, lon, mean_temp
    FROM (SELECT *, unnest(['hottest', 'coldest']) AS kind FROM ({LOCATED_SERIES})) QUALIFY temp_rank <= 3"""

TRACK_HEAT_EVENTS = f"""
    WITH RECURSIVE hot AS MATERIALIZED (
        SELECT obs_date, grid_lat, grid_lon, avg(anomaly) AS warmth,
            row_number() OVER (ORDER BY obs_date, grid_lat, grid_lon) AS id
        FROM ({LOCATED_SERIES}) JOIN ({DAILY_ANOMALIES}) USING (station_id, obs_date)
        GROUP BY obs_date, grid_lat, grid_lon HAVING round(warmth, 6) >= 10
    ), touching AS MATERIALIZED (
        SELECT a.id AS one, b.id AS other
        FROM (SELECT *, obs_date + unnest([-1, 0, 1]) AS near_date FROM hot) a JOIN hot b ON b.obs_date = near_date
        WHERE abs(a.grid_lat - b.grid_lat) <= 1 AND abs(a.grid_lon - b.grid_lon) IN (0, 1, 359)
    ), reached (first, id) AS (
        SELECT one, one FROM touching GROUP BY one HAVING min(other) = one
        UNION
        SELECT first, other FROM reached JOIN touching ON id = one
    )
    SELECT arg_min(obs_date, id) AS start_date, arg_min(grid_lat, id) AS start_lat, arg_min(grid_lon, id) AS start_lon,
        max(obs_date) AS end_date, count(*) AS cell_days, count(DISTINCT (grid_lat, grid_lon)) AS cells,
        max(warmth) AS peak_anomaly
    FROM hot JOIN (SELECT id, min(first) AS event FROM reached GROUP BY id) USING (id) GROUP BY event"""
