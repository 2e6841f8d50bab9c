"""Tests for minimax sharding."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement, pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import sharding
from skyledger.llm.sharding import (
    GroupRange,
    find_minimax_boundaries,
    plan_shards,
    shard_documents,
    write_shards,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, sort_rows, random_text
from tests.support import collect_sorted_rows


def shard_sizes(group_sizes, num_shards):
    boundaries = find_minimax_boundaries(
        [GroupRange(index, index, size) for index, size in enumerate(group_sizes)],
        num_shards,
    )
    return [end - start for start, end in pairwise([0, *boundaries])]


@settings(deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=9), st.integers(1, 4))
def test_boundaries_minimize_max_shard_size(group_sizes, num_shards):
    optimal_max_size = min(
        max(
            sum(group_sizes[start:end])
            for start, end in pairwise([0, *boundaries, len(group_sizes)])
        )
        for boundaries in combinations_with_replacement(
            range(len(group_sizes)), num_shards - 1
        )
    )
    actual_sizes = shard_sizes(group_sizes, num_shards)
    assert (max(actual_sizes), sum(actual_sizes)) == (
        optimal_max_size,
        sum(group_sizes),
    ) and len(actual_sizes) <= num_shards


def test_skewed_group_does_not_unbalance_other_shards():
    assert shard_sizes([1] * 10 + [500] + [1] * 20, 4) == [10, 500, 10, 10]


def test_iterative_refinement_matches_exact_boundaries(scattered, monkeypatch):
    monkeypatch.setattr(sharding, "RUNS_PER_PASS", 1)
    rows = [
        (doc_id, random_text(doc_id % 700, doc_id % 700 % 23)) for doc_id in range(900)
    ]
    plan = (
        plan_shards(make_documents_df(scattered, rows), 7)
        .orderBy("shard", "slot")
        .collect()
    )

    doc_ids_by_text = defaultdict(list)
    size_by_shard = Counter()
    for doc_id, text in rows:
        doc_ids_by_text[text].append(doc_id)
    for row in plan:
        size_by_shard[row.shard] += row.size
    assert [row.doc_id for row in plan] == sum(doc_ids_by_text.values(), [])
    assert list(size_by_shard.values()) == shard_sizes(
        [(len(text) + 1) * len(ids) for text, ids in doc_ids_by_text.items()], 7
    )
    row_counts = Counter(row.shard for row in plan).values()
    assert [row.slot for row in plan] == [
        slot for count in row_counts for slot in range(count)
    ]


def test_edge_case_rows_get_unique_slots(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = sort_rows(
        (doc_id, len(content) + 1, zlib.crc32(content))
        for doc_id, content in encoded_docs
    )
    assert (
        collect_sorted_rows(plan_shards(docs_df, 3), "doc_id", "size", "text_crc32")
        == expected
    )

    sharded_rows = shard_documents(
        docs_df.withColumn("shard", docs_df.text), 3
    ).collect()
    assert sort_rows(row[:-2] for row in sharded_rows) == collect_sorted_rows(docs_df)
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(EDGE_CASE_ROWS)
    assert len({(row.text or "", row.shard) for row in sharded_rows}) == len(
        {content for _, content in encoded_docs}
    )


def test_shard_files_are_sorted_by_slot(scattered, tmp_path):
    write_shards(
        scattered.range(200).selectExpr("id % 2 AS shard", "99 - id div 2 AS slot"),
        str(tmp_path / "shards"),
    )
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert len(files) > 1 and sum(
        (pq.read_table(file)["slot"].to_pylist() for file in files), []
    ) == list(range(100))


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert shard_documents(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        plan_shards(make_documents_df(spark, []), 0)
