"""Current, point-in-time and historical views of versioned cells.

The live version is the one with the greatest ``ts_ms``. Ties are broken by the greatest binary value,
so writes are order-independent and idempotent.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    desc,
    isnotnull,
    left,
    length,
    lit,
    right,
    stack,
    struct,
    when,
    zeroifnull,
)

from skyledger.cells.layout import NAME_CELL, TEMP_CELL, cluster_cells, value_text
from skyledger.operators.dedupe import top_n_per_key
from skyledger.operators.sequences import with_range_bucket, with_previous

CELL_KEY_COLUMNS = ("row_key", "family", "qualifier")
DAY_SUFFIXES = [f"{day:02d}" for day in range(1, 32)]


def live_cells(cells: DataFrame) -> DataFrame:
    """Return the live version of each cell."""
    version = struct("ts_ms", "value")
    is_name = col("is_name")
    latest = _group_paired_cells(cluster_cells(cells), "cluster").agg(
        F.max(when(is_name, version)).alias("name"),
        F.max(when(~is_name, version)).alias("other"),
    )
    other_column = [
        coalesce(field, lit(default)) for field, default in TEMP_CELL._asdict().items()
    ]
    stack_expr = stack(lit(2), *map(lit, NAME_CELL), "name", *other_column, "other")
    unpivoted = latest.select(
        "row_key", stack_expr.alias("family", "qualifier", "live")
    )
    return unpivoted.filter(isnotnull("live")).select(*CELL_KEY_COLUMNS, "live.*")


def count_live_cells(cells: DataFrame) -> DataFrame:
    """Return a single row with the exact ``live_cells`` count.

    Keys that differ only in their day suffix are shuffled as one row with a bitmap of days. Keys without a day suffix
    are left intact and use bit 0.
    """
    key = col("row_key")
    suffix = right("row_key", lit(2))
    is_name = col("is_name")
    has_day = suffix.isin(DAY_SUFFIXES)
    key_prefix = when(has_day, left(key, length(key) - 2)).otherwise(key)
    day_bit = call_function(
        "shiftleft",
        lit(1).cast("long"),
        when(has_day, suffix.try_cast("int")).otherwise(0),
    )
    overlap_mask = bit_or(when(is_name, col("bit"))).bitwiseAND(
        bit_or(when(~is_name, col("bit")))
    )
    cell_count = bit_count(bit_or("bit")) + zeroifnull(bit_count(overlap_mask))
    group_counts = _group_paired_cells(
        cells.withColumns({"row_key": key_prefix, "bit": day_bit})
    ).agg(cell_count.alias("cells"))
    return group_counts.agg(coalesce(F.sum("cells"), lit(0)).alias("live_cells"))


def _group_paired_cells(cells: DataFrame, *extra_keys: str) -> GroupedData:
    """Group versions by cell, combining each row key's name and temperature into one group to halve the shuffle.

    The combined group has a null family and qualifier, and ``is_name`` distinguishes its two cells.
    """
    is_unknown_column = ~(NAME_CELL.matches() | TEMP_CELL.matches())
    group_columns = {
        field: when(is_unknown_column, col(field)) for field in ("family", "qualifier")
    }
    return cells.withColumns({**group_columns, "is_name": NAME_CELL.matches()}).groupBy(
        *extra_keys, *CELL_KEY_COLUMNS
    )


def decode_cell_values(cells: DataFrame) -> DataFrame:
    """Replace the binary ``value`` column with the decoded ``value_text``."""
    return cells.withColumn("value", value_text()).withColumnRenamed(
        "value", "value_text"
    )


def get_cells_as_of(cells: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return the versions that were live at ``cutoff_ms``, flagging those that have since been ``superseded``."""
    is_within_cutoff = col("ts_ms") <= cutoff_ms
    per_cell = cells.groupBy(*CELL_KEY_COLUMNS).agg(
        F.max(when(is_within_cutoff, struct("ts_ms", "value"))).alias("version"),
        bool_or(~is_within_cutoff).alias("superseded"),
    )
    return per_cell.filter(col("version").isNotNull()).select(
        *CELL_KEY_COLUMNS, "version.*", "superseded"
    )


def deduplicate_versions(cells: DataFrame) -> DataFrame:
    """Keep the greatest value for each cell and ``ts_ms``."""
    return cells.groupBy(*CELL_KEY_COLUMNS, "ts_ms").agg(F.max("value").alias("value"))


def get_latest_versions(cells: DataFrame, max_versions: int) -> DataFrame:
    """Return the latest ``max_versions`` distinct versions of each cell."""
    if max_versions < 1:
        raise ValueError("at least the live version must be kept")
    return top_n_per_key(
        deduplicate_versions(cells), CELL_KEY_COLUMNS, [desc("ts_ms")], max_versions
    ).drop("rank")


def find_value_changes(cells: DataFrame) -> DataFrame:
    """Return versions whose bytes differ from the previous version, with the old and new values as text."""
    versions = with_range_bucket(
        deduplicate_versions(cells), *CELL_KEY_COLUMNS, "ts_ms"
    )
    lagged = with_previous(
        versions, CELL_KEY_COLUMNS, "ts_ms", col("piece"), struct("ts_ms", "value")
    )
    return lagged.filter(col("value") != col("previous.value")).select(
        *CELL_KEY_COLUMNS,
        "ts_ms",
        col("previous.ts_ms").alias("previous_ts_ms"),
        value_text("previous.value").alias("old_text"),
        value_text().alias("new_text"),
    )
