"""Equi-joins of a large, skewed table with a smaller one that also grows with the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from skyledger.operators.partitions import max_streamed_shuffle_partitions, task_count
from skyledger.operators.sizes import (
    fits_broadcast,
    fits_hash_join,
    materialize_with_size,
    materialize_with_size_if_small,
)
from skyledger.sources.scratch import materialize

ROWS_PER_LANE = 50_000
MAX_LANES = 16_384
# Only this many of the most frequent keys are salted, which bounds the size of the broadcast key list. Any other key
# holds less than 1/10,000 of the rows and is joined in a single salt bucket (lane).
MAX_SPLIT_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    key_counts: DataFrame | None = None,
    strategy: str = "merge",
    bounded: bool = False,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Equi-join ``df`` with ``lookup`` on ``keys`` and an optional extra ``condition``.

    A lookup that passes ``fits_broadcast`` is broadcast, so ``df`` is not shuffled. Otherwise both sides are shuffled,
    with each skewed key salted and its lookup rows replicated to every salt bucket. A small lookup derived from large
    sources is only known to fit if the caller has passed it through ``materialize_with_size``.

    ``how`` is inner, left, left_semi or left_anti. Passing ``key_counts``, the row ``count`` per key, saves a scan.
    Shuffled joins use sort-merge unless ``strategy`` is shuffle_hash, which holds a lookup partition in memory.

    A ``bounded`` join derives its partition count from the number of rows in ``df``, regardless of compressed size.
    Above ``max_streamed_shuffle_partitions``, the count is capped and a shuffle hash join is used, so that ``df`` is
    neither buffered before the shuffle nor sorted after it. Only a lookup too large to hash is still sorted, using the
    uncapped partition count.

    The ``spread_by`` columns are hashed into the salt, which spreads a skewed key across its buckets even if all its
    rows come from one input partition.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be {how}")
    lookup = materialize_with_size_if_small(lookup)
    if fits_broadcast(lookup):
        return _join(df, broadcast(lookup), keys, how, condition)
    if key_counts is None:
        counts = df.groupBy(*keys).count()
        key_counts = materialize(counts) if bounded else counts
    num_partitions = (
        task_count(df.sparkSession, key_counts.agg(F.sum("count")).first()[0] or 0)
        if bounded
        else 0
    )
    if num_partitions > (
        max_partitions := max_streamed_shuffle_partitions(df.sparkSession)
    ):
        lookup = materialize_with_size(lookup)
        if fits_hash_join(lookup, max_partitions):
            num_partitions, strategy = max_partitions, "shuffle_hash"
    df, lookup = _salt_skewed_keys(df, lookup, keys, key_counts, spread_by)
    if bounded:
        df, lookup = (
            side.repartition(num_partitions, *keys, "_lane") for side in (df, lookup)
        )
    # Without the hint, Spark would still broadcast a lookup that is only small when compressed on disk.
    return _join(df, lookup.hint(strategy), [*keys, "_lane"], how, condition).drop(
        "_lane"
    )


def _join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def _salt_skewed_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    skewed_keys = broadcast(_find_skewed_keys(key_counts, keys))
    key_matches = struct(*keys) == col("_key")
    df, lookup = (
        side.join(skewed_keys, key_matches, "left").drop("_key")
        for side in (df, lookup)
    )
    num_buckets = coalesce("_lanes", lit(1))
    # Salt by partition id: unlike a random number it is stable across task retries, and unlike a row hash
    # it also separates exact duplicates.
    offset = pmod(F.hash(*spread_by), num_buckets) if spread_by else 0
    salted_df = df.withColumn("_lane", (spark_partition_id() + offset) % num_buckets)
    replicated_lookup = lookup.withColumn(
        "_lane", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.drop("_lanes"), replicated_lookup.drop("_lanes")


def _find_skewed_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that need multiple salt buckets. Keys are compared as structs, so skewed nulls are salted too."""
    skewed_counts = key_counts.filter(col("count") > ROWS_PER_LANE)
    num_buckets = least(ceil(col("count") / ROWS_PER_LANE), lit(MAX_LANES)).cast("int")
    top_keys = skewed_counts.orderBy(desc("count"), *keys).limit(MAX_SPLIT_KEYS)
    return top_keys.select(struct(*keys).alias("_key"), num_buckets.alias("_lanes"))
