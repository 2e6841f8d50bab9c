"""Data quality checks for the cell table, and impact analysis for loads and catalog changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    struct,
    substring_index,
    when,
)

from skyledger.catalog.lookup import with_station_number
from skyledger.cells.layout import (
    NAME_CELL,
    TEMP_CELL,
    decode_numeric_value,
    value_text,
)
from skyledger.cells.versions import CELL_KEY_COLUMNS
from skyledger.functions.keys import (
    format_date,
    classify_key_error,
    extract_key_month,
    format_place,
    row_key,
)
from skyledger.operators.joins import lookup_join
from skyledger.operators.sizes import materialize_with_size
from skyledger.readings.enrichment import enrich_readings
from skyledger.readings.validation import DATE_PARTS
from skyledger.sources.scratch import materialize


def key_problems(cells: DataFrame) -> DataFrame:
    """Validate row keys and their live cells, returning one row per key and ``problem``. Valid rows are omitted."""
    per_key = cells.groupBy("row_key").agg(
        NAME_CELL.live_version().alias("name"),
        TEMP_CELL.live_version().alias("temp"),
        bool_and(NAME_CELL.matches() | TEMP_CELL.matches()).alias("all_known"),
        F.max("ts_ms").alias("newest_ts_ms"),
    )
    problems = array(
        classify_key_error(),
        when(col("name").isNull(), "missing_name").when(
            value_text("name.value").isNull(), "bad_name"
        ),
        when(col("temp").isNull(), "missing_temp").when(
            decode_numeric_value("temp.value").isNull(), "bad_temp"
        ),
        when(~col("all_known"), "unknown_column"),
    )
    return per_key.select(
        "row_key", explode(problems).alias("problem"), "newest_ts_ms"
    ).dropna(subset="problem")


def reconcile_with_warehouse(records: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the names and dates where cell records and warehouse rows differ, with the first ``status`` that applies.

    The two tables are not committed atomically, so an interrupted job can leave them out of sync. Using a union and
    aggregation instead of a join makes the comparison null-safe and avoids fan-out when stations share a name.
    """
    group_keys = ["name", *DATE_PARTS]
    unioned = records.select(
        *group_keys, "mean_temp", lit(True).alias("is_record")
    ).union(warehouse.select("stationName", *DATE_PARTS, "meanTemp", lit(False)))
    per_value = unioned.groupBy(*group_keys, "mean_temp").agg(
        count_if("is_record").alias("records"),
        count_if(~col("is_record")).alias("rows"),
    )
    per_group = per_value.groupBy(*group_keys).agg(
        F.sum("records").alias("cell_records"),
        F.sum("rows").alias("warehouse_rows"),
        bool_or(col("rows") == 0).alias("has_stray_value"),
    )
    status = (
        when(col("warehouse_rows") == 0, "only_cells")
        .when(col("cell_records") == 0, "only_warehouse")
        .when(col("has_stray_value"), "value_differs")
        .when(col("cell_records") != col("warehouse_rows"), "count_differs")
    )
    return (
        per_group.withColumn("status", status)
        .drop("has_stray_value")
        .dropna(subset="status")
    )


def compute_monthly_control_totals(
    records: DataFrame, warehouse: DataFrame, version_ms: int
) -> DataFrame:
    """Count warehouse rows, cell records, and records written by load ``version_ms`` for each month."""
    month_columns = [col(part).cast("int").alias(part) for part in ("year", "month")]
    unioned = records.select(*month_columns, "ts_ms").unionByName(
        warehouse.select(*month_columns), allowMissingColumns=True
    )
    return unioned.groupBy("year", "month").agg(
        count_if(col("ts_ms").isNull()).alias("warehouse_rows"),
        count("ts_ms").alias("cell_records"),
        count_if(col("ts_ms") == version_ms).alias("new_records"),
    )


def filter_to_stored_dates(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep readings whose date matches a row key suffix in ``stored``. Others cannot conflict at any location."""
    stored_dates = materialize_with_size(
        stored.select(substring_index("row_key", "|", -1).alias("_date")).distinct()
    )
    with_date = readings.withColumn("_date", format_date())
    return lookup_join(
        with_date, stored_dates, ["_date"], "left_semi", bounded=True
    ).drop("_date")


def find_load_conflicts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Find live cells in ``stored`` whose value differs in ``incoming``, with the ``effect`` of publishing the load.

    The incoming value either ``overwrites`` the stored one, or is ``hidden`` by a greater stored version, for example
    due to clock skew. The two sides are unioned to avoid a many-to-many join of versions, and only months present in
    both are compared.
    """
    version = struct("ts_ms", "value")
    month = extract_key_month().alias("month")
    old = stored.select(*CELL_KEY_COLUMNS, month, version.alias("old"))
    new = incoming.select(*CELL_KEY_COLUMNS, month, version.alias("new"))
    shared_months = materialize(
        old.select("month").distinct().join(new.select("month").distinct(), "month")
    )
    unioned = lookup_join(
        old.unionByName(new, allowMissingColumns=True),
        shared_months,
        ["month"],
        "left_semi",
    )
    latest = unioned.groupBy(*CELL_KEY_COLUMNS).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    return latest.filter(col("old.value") != col("new.value")).select(
        *CELL_KEY_COLUMNS,
        when(col("new") > col("old"), "overwrites").otherwise("hidden").alias("effect"),
        col("old.ts_ms").alias("stored_ts_ms"),
        value_text("old.value").alias("stored_text"),
        value_text("new.value").alias("new_text"),
    )


def find_key_collisions(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Find row keys shared by multiple readings, classified by ``kind``: shared_place, conflict or repeat.

    ``stations`` must include the ``place`` column.
    """
    key_columns = ["place", *DATE_PARTS]
    candidates = _find_collision_candidates(readings, stations)
    per_key = candidates.groupBy(*key_columns).agg(
        count("*").alias("readings"),
        count_distinct("station_number").alias("stations"),
        count_distinct("mean_temp").alias("temps"),
        F.min("mean_temp").alias("min_temp"),
        F.max("mean_temp").alias("max_temp"),
    )
    kind = (
        when(col("stations") > 1, "shared_place")
        .when(col("temps") > 1, "conflict")
        .otherwise("repeat")
    )
    return (
        per_key.filter(col("readings") > 1)
        .select(row_key().alias("row_key"), "*", kind.alias("kind"))
        .drop(*key_columns)
    )


def _find_collision_candidates(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return all readings with duplicate row keys, plus a few false positives, with ``place`` added.

    Most keys are unique and can be ruled out without grouping by key. Each location and month is aggregated into two
    bitmaps: days ``seen`` at least once, and days seen an ``odd`` number of times. If the days with an even count
    account for all duplicate readings, only those days collide. Otherwise the whole month is a candidate.
    """
    station_month_keys = ["station_number", "year", "month"]
    place_month_keys = ["place", "year", "month"]
    # Out-of-range days wrap around and may share a bit, which can only add false positives.
    day_bit = expr("shiftleft(1L, day)")
    aggregates = [
        count("*").alias("count"),
        bit_or(day_bit).alias("seen"),
        bit_xor(day_bit).alias("odd"),
    ]
    monthly_bitmaps = materialize(
        readings.groupBy(*station_month_keys).agg(*aggregates)
    )
    bitmaps_with_place = materialize(
        monthly_bitmaps.join(
            with_station_number(stations).select("station_number", "place"),
            "station_number",
        )
    )

    seen_mask = bit_or("seen")
    even_mask = seen_mask.bitwiseXOR(bit_xor("odd"))
    duplicate_count = F.sum("count") - bit_count(seen_mask)
    candidate_mask = (
        when(duplicate_count == bit_count(even_mask), even_mask)
        .otherwise(seen_mask)
        .alias("suspect_days")
    )
    candidate_months = (
        bitmaps_with_place.groupBy(*place_month_keys)
        .agg(candidate_mask)
        .filter(col("suspect_days") != 0)
    )
    candidates = materialize_with_size(
        lookup_join(bitmaps_with_place, candidate_months, place_month_keys).select(
            *station_month_keys, "place", "suspect_days"
        )
    )
    is_candidate = day_bit.bitwiseAND(col("suspect_days")) != 0
    return lookup_join(
        readings,
        candidates,
        station_month_keys,
        condition=is_candidate,
        key_counts=monthly_bitmaps,
        bounded=True,
    )


def find_changed_keys(
    readings: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Find each station's row keys that change when the lookup is updated from ``before`` to ``after``.

    ``still_used`` flags old keys that must not be deleted, because a reading still maps to them after the change.
    """
    places = materialize(
        before.select("station_id", format_place().alias("old_place")).join(
            after.select("station_id", format_place().alias("new_place")), "station_id"
        )
    )
    has_moved = col("old_place") != col("new_place")
    vacated_places = places.filter(has_moved).select(
        col("old_place").alias("new_place"), lit(True).alias("inherits")
    )
    flagged = lookup_join(places, vacated_places.distinct(), ["new_place"], "left")
    affected_stations = materialize_with_size(
        flagged.filter(has_moved | col("inherits"))
    )

    daily_counts = materialize(
        enrich_readings(readings, affected_stations)
        .groupBy(*affected_stations.columns, *DATE_PARTS)
        .count()
    )
    keys_in_use = daily_counts.filter("inherits").select(
        row_key("new_place").alias("old_key"), lit(True).alias("still_used")
    )
    key_changes = daily_counts.filter(has_moved).select(
        "station_id",
        row_key("old_place").alias("old_key"),
        row_key("new_place").alias("new_key"),
        col("count").alias("readings"),
    )
    return lookup_join(
        key_changes, materialize_with_size(keys_in_use.distinct()), ["old_key"], "left"
    ).fillna({"still_used": False})
