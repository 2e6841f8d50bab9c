"""Partition an ordered corpus into contiguous shards, minimising the size of the largest shard.

Identical texts form a group that is never split. The search is exact but runs on a summary: ranges of consecutive
groups with their total sizes. It assumes a range can be split anywhere, then uses Spark to subdivide only the ranges
that contain a shard boundary, repeating until every boundary falls between two groups.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    floor,
    get,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from skyledger.llm.batches import text_or_empty
from skyledger.operators.joins import lookup_join
from skyledger.operators.sequences import with_running_total
from skyledger.operators.sizes import materialize_with_size
from skyledger.sources.scratch import materialize

# Approximate number of ranges added to the summary by each refinement pass.
RUNS_PER_PASS = 4_096


class GroupRange(NamedTuple):
    """A range of consecutive groups: the start positions of its ``first`` and ``last`` group, and its total ``size``."""

    first: int
    last: int
    size: int


def plan_shards(
    docs: DataFrame, num_shards: int = 16, *extra_cols: Column
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, any ``extra_cols``, ``shard`` and ``slot`` for each input row.

    A document's size is its UTF-8 byte length plus one. Identical texts are grouped, treating null as empty. Groups are
    ordered by their smallest id, and rows within a group by id, nulls first. Duplicate rows each get their own slot.
    Slots start at 0 in each shard. A group larger than an even share gets its own shard, and the remaining shards are
    balanced independently of it. If there are too few groups, the trailing shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text_bytes = text_or_empty().cast("binary")
    metadata = docs.select(
        unhex(sha2(text_bytes, 256)).alias("digest"),
        col("doc_id").cast("long"),
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        *extra_cols,
    )
    positioned = _with_corpus_position(materialize(metadata))
    groups = materialize(
        positioned.groupBy("digest").agg(
            F.min("position").alias("start"), F.sum("size").alias("size")
        )
    )
    shard_starts = [0, *_find_shard_starts(groups, num_shards)]
    shard = _interval_index(col("position"), shard_starts)
    slot = col("position") - get(lit(shard_starts), shard)
    return positioned.select(
        *metadata.columns[1:], shard.alias("shard"), slot.alias("slot")
    )


def shard_documents(docs: DataFrame, num_shards: int = 16) -> DataFrame:
    """Return ``docs`` with the ``shard`` and ``slot`` columns from ``plan_shards`` added or replaced.

    Planning uses only per-row metadata, so the texts are shuffled just once, to join them to the plan.
    """
    rows = docs.drop("shard", "slot").select(struct("*").alias("row"), "doc_id", "text")
    row_hash = unhex(sha2(to_json("row"), 256)).alias("identity")
    plan = plan_shards(rows, num_shards, row_hash)
    distinct_rows = rows.select("row", row_hash).dropDuplicates(["identity"])
    return distinct_rows.join(plan, "identity").select("row.*", "shard", "slot")


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of ``shard_documents`` to a new Parquet table, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.parquet(path, partitionBy="shard")


def find_minimax_boundaries(ranges: Sequence[GroupRange], num_shards: int) -> list[int]:
    """Return the cumulative size at the end of each shard, for the smallest capacity at which greedy packing fits."""
    offsets = list(accumulate((group_range.size for group_range in ranges), initial=0))

    def pack_shards(capacity: int) -> list[int]:
        ends = [0]
        while len(ends) <= num_shards and ends[-1] < offsets[-1]:
            end = min(ends[-1] + capacity, offsets[-1])
            range_index = bisect_right(offsets, end) - 1
            if (
                end < offsets[-1]
                and ranges[range_index].first == ranges[range_index].last
            ):
                end = (
                    offsets[range_index]
                    if offsets[range_index] > ends[-1]
                    else offsets[range_index + 1]
                )
            ends.append(end)
        return ends

    capacity = bisect_left(
        range(offsets[-1]),
        True,
        lo=1,
        key=lambda candidate: pack_shards(candidate)[-1] == offsets[-1],
    )
    return pack_shards(capacity)[1:]


def _with_corpus_position(metadata: DataFrame) -> DataFrame:
    """Add each row's zero-based ``position`` in the corpus."""
    groups = metadata.groupBy("digest").agg(
        F.min("doc_id").alias("lead"), count("*").alias("copies")
    )
    duplicate_groups = materialize_with_size(
        groups.filter(col("copies") > 1).drop("copies")
    )
    with_group_id = lookup_join(
        metadata, duplicate_groups, ["digest"], "left"
    ).withColumn("lead", coalesce("lead", "doc_id"))
    numbered, _ = with_running_total(with_group_id, ["lead", *metadata.columns], lit(1))
    return materialize(
        numbered.select(*metadata.columns, (col("running_total") - 1).alias("position"))
    )


def _find_shard_starts(groups: DataFrame, num_shards: int) -> list[int]:
    """Return the start position of each shard after the first."""
    full_range = GroupRange(
        *groups.agg(F.min("start"), F.max("start"), F.sum("size")).first()
    )
    ranges = [full_range] if full_range.size else []
    while True:
        offsets = list(
            accumulate((group_range.size for group_range in ranges), initial=0)
        )
        range_indices = {
            boundary: bisect_right(offsets, boundary) - 1
            for boundary in find_minimax_boundaries(ranges, num_shards)[:-1]
        }
        ranges_to_split = {
            ranges[index]
            for boundary, index in range_indices.items()
            if boundary != offsets[index]
        }
        if not ranges_to_split:
            return [ranges[index].first for index in range_indices.values()]
        ranges = sorted(
            {*ranges, *_split_ranges(groups, sorted(ranges_to_split))} - ranges_to_split
        )


def _split_ranges(groups: DataFrame, ranges: Sequence[GroupRange]) -> list[GroupRange]:
    """Split ``ranges`` into smaller ranges that cover the same groups."""
    buckets_per_range = max(RUNS_PER_PASS // len(ranges), 16)
    start = col("start")
    range_starts = [group_range.first for group_range in ranges]
    with_range_index = groups.withColumn("run", _interval_index(start, range_starts))
    first = get(lit(range_starts), "run")
    last = get(lit([group_range.last for group_range in ranges]), "run")
    bucket = floor((start - first) / (last - first + 1) * buckets_per_range)
    subranges = with_range_index.filter(start.between(first, last)).groupBy(
        "run", bucket
    )
    return [
        GroupRange(*row[2:])
        for row in subranges.agg(F.min(start), F.max(start), F.sum("size")).collect()
    ]


def _interval_index(
    value: Column, starts: Sequence[int], base_index: int = 0
) -> Column:
    """Build a binary search expression for the index of the last entry <= ``value`` in sorted ``starts``, or 0 if none."""
    if len(starts) == 1:
        return lit(base_index)
    mid = len(starts) // 2
    lower = _interval_index(value, starts[:mid], base_index)
    upper = _interval_index(value, starts[mid:], base_index + mid)
    return when(value < starts[mid], lower).otherwise(upper)
