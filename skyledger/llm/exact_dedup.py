"""Sort-based exact deduplication. Texts are compared in full, so hash collisions cannot cause false matches."""

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from skyledger.llm.batches import select_ids_and_texts, map_rows, text_or_empty
from skyledger.operators.joins import lookup_join
from skyledger.operators.sizes import materialize_with_size
from skyledger.sources.scratch import materialize

# Bytes of text prefix in the range partition key. This limits the size of the sample used to pick partition boundaries.
SPLITTER_BYTES = 64

_RUN_SCHEMA = (
    "run long, doc_id long, opens_run boolean, text_sha256 string, edge_content binary"
)


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to one space. The pattern skips single spaces."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they are equal after ``normalise_whitespace``, with null treated as empty. Exactly one row
    per group is kept, even if that row is repeated: the one with the smallest id, with null ids sorted last.

    Rows are range partitioned by their normalised bytes, Spark sorts each partition on disk, and every text is compared
    in full with the previous one. A hash and the id break ties between equal prefixes, so a large duplicate group is
    spread over many partitions. Its runs are merged by comparing the texts at the partition boundaries.
    """
    contents = select_ids_and_texts(docs).select(
        normalise_whitespace(col("text")).cast("binary").alias("content"), "doc_id"
    )
    range_key = [substring("content", 1, SPLITTER_BYTES), xxhash64("content")]
    by_id = asc_nulls_last("doc_id")
    sorted_rows = contents.repartitionByRange(*range_key, by_id).sortWithinPartitions(
        "content", by_id
    )
    numbered_rows = sorted_rows.select(
        "content", *range_key, "doc_id", monotonically_increasing_id()
    )
    runs = materialize(map_rows(numbered_rows, _label_duplicate_runs, _RUN_SCHEMA))

    is_boundary = col("edge_content").isNotNull()
    boundary_runs = (
        runs.filter(is_boundary)
        .groupBy("edge_content")
        .agg(sort_array(collect_set("run")).alias("runs"))
    )
    mapping_cols = [explode("runs").alias("run"), get("runs", 0).alias("group")]
    run_to_group = boundary_runs.filter(size("runs") > 1).select(*mapping_cols)
    # Only groups at a boundary can span partitions, so this broadcast grows only with the number of partitions.
    rows = runs.filter(~is_boundary).join(broadcast(run_to_group), "run", "left")
    rows = rows.withColumn("group", coalesce("group", "run"))
    groups = rows.groupBy("group").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return lookup_join(
        rows,
        materialize_with_size(groups.filter(col("group_size") > 1)),
        ["group"],
        "left",
    ).select(
        "doc_id",
        coalesce("keep_id", "doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (col("opens_run") & (col("run") == col("group"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, unchanged. Ties on id and text are broken arbitrarily."""
    join_key = (
        struct(col("doc_id").cast("long").alias("doc_id"), "text_sha256")
        .cast("string")
        .alias("key")
    )
    digest = sha2(normalise_whitespace(text_or_empty()), 256).alias("text_sha256")
    rows = (
        docs.select("doc_id", digest, struct("*").alias("row"))
        .select(join_key, "row")
        .dropDuplicates(["key"])
    )
    return rows.join(
        find_exact_duplicates(docs).filter("kept").select(join_key), "key", "left_semi"
    ).select("row.*")


def _label_duplicate_runs(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Label each run of equal contents with its first row id, then emit an extra row per partition boundary run."""
    lower_runs, upper_runs = [], []
    for (content, *range_key), run_rows in groupby(rows, key=lambda row: row[:3]):
        digest, run_id = hashlib.sha256(content).hexdigest(), None
        for *_, doc_id, row_id in run_rows:
            run_id = row_id if run_id is None else run_id
            yield run_id, doc_id, row_id == run_id, digest, None
        lower_runs, upper_runs = (
            _select_boundary_runs([*runs, (range_key, run_id, content)], bound_fn)
            for runs, bound_fn in ((lower_runs, min), (upper_runs, max))
        )
    for _, run_id, content in lower_runs + upper_runs:
        yield run_id, None, None, None, content


def _select_boundary_runs(runs: list[tuple], bound_fn: Callable) -> list[tuple]:
    boundary_key = bound_fn(run[0] for run in runs)
    return [run for run in runs if run[0] == boundary_key]
