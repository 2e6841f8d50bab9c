"""Tests for source mixing with hash-threshold sampling."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, substring

from skyledger.llm.mixing import compute_capped_targets, plan_mixture
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    tokenize_words,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows

DOC_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_shortfall_from_capped_sources(spark):
    rows = [("a", 10, 5), ("b", 70, 1), ("c", 920, 4), ("d", 0, 9), ("unnamed", 0, 0)]
    targets_df = compute_capped_targets(
        create_df(spark, "source string, source_size long, weight double", rows),
        [1, 0.5, 9],
        2,
    )

    def get_targets(budget):
        return dict(
            collect_sorted_rows(
                targets_df.filter(col("budget") == budget), "source", "target"
            )
        )

    assert get_targets(1) == {"a": 20, "b": 140, "c": 840, "d": 0, "unnamed": 0}
    assert get_targets(0.5) == {"a": 20, "b": 96, "c": 384, "d": 0, "unnamed": 0}
    assert get_targets(9) == {source: 2 * size for source, size, _ in rows}


def test_handles_too_many_sources_to_broadcast(scattered):
    # Every three 4-word sources share an 18-word budget: the first is capped at 8, and the others split the rest 2:1.
    source_col = format_string("host%06d", col("id") % 120_000).alias("source")
    docs_df = scattered.range(480_000).select(
        col("id").alias("doc_id"), lit("word").alias("text"), source_col
    )
    decisions_df = plan_mixture(docs_df, (5, 2, 1), [1.5]).decisions(1.5)
    source_totals_df = decisions_df.groupBy("source", "target").agg(
        F.sum("copies").alias("taken")
    )
    summary_df = source_totals_df.groupBy(
        substring("source", 5, 6).cast("int") % 3, "target", "taken"
    ).count()
    expected = [(0, 8, 8, 40_000), (1, 20 / 3, 7, 40_000), (2, 10 / 3, 3, 40_000)]
    assert collect_sorted_rows(summary_df) == [pytest.approx(row) for row in expected]


def test_thresholds_match_sort_based_selection_and_mixtures_are_nested(scattered):
    sources = ["hot", "hot", "hot", "Z", "é", None]
    docs_df = make_documents_df(
        scattered,
        [(n, random_text(n, n % 17), sources[n % 6]) for n in range(6000)],
        DOC_WITH_SOURCE_SCHEMA,
    )
    mixture = plan_mixture(docs_df, (5, 2, 1), [0.25, 1.5])
    hash_by_id = dict(collect_sorted_rows(mixture.sizes, "doc_id", "draw"))
    small_mix, large_mix = (
        sorted(
            mixture.decisions(budget).collect(), key=lambda row: hash_by_id[row.doc_id]
        )
        for budget in (0.25, 1.5)
    )

    words_per_weight = sum(row.size for row in small_mix) * 0.25 / 13
    targets = {
        "Z": 5 * words_per_weight,
        "hot": 2 * words_per_weight,
        "é": words_per_weight,
        None: 5 * words_per_weight,
    }
    assert {row.source: row.target for row in small_mix} == pytest.approx(targets)
    assert all(
        0 <= small_row.copies <= large_row.copies <= 2
        for small_row, large_row in zip(small_mix, large_mix)
    )
    for rows in (
        [row for row in mix if row.source == source]
        for mix in (small_mix, large_mix)
        for source in targets
    ):
        cumulative_sizes = accumulate((row.size for row in rows * 2), initial=0)
        abs_error = abs(sum(row.size * row.copies for row in rows) - rows[0].target)
        assert abs_error == min(
            abs(num_words - rows[0].target) for num_words in cumulative_sizes
        )

    sampled_df = mixture.take(docs_df, 1.5)
    assert sampled_df.columns == docs_df.columns and "Sort" not in get_physical_plan(
        sampled_df
    )
    assert Counter(row.doc_id for row in sampled_df.collect()) == +Counter(
        {row.doc_id: row.copies for row in large_mix}
    )


def test_sizes_and_samples_edge_case_rows(spark):
    rows = [
        (doc_id, text, "words" if tokenize_words(text) else "empty")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs_df = make_documents_df(spark, rows, DOC_WITH_SOURCE_SCHEMA)
    mixture = plan_mixture(docs_df, {"words": 1, "empty": 1}, [2])
    assert collect_sorted_rows(mixture.decisions(2), "doc_id", "size") == sort_rows(
        (i, len(tokenize_words(text))) for i, text in EDGE_CASE_ROWS
    )
    non_empty_df = docs_df.filter("source = 'words'")
    assert collect_sorted_rows(mixture.take(docs_df, 2)) == collect_sorted_rows(
        non_empty_df.union(non_empty_df)
    )


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    empty_df = make_documents_df(spark, [], DOC_WITH_SOURCE_SCHEMA)
    mixture = plan_mixture(empty_df, (1,), [1])
    assert mixture.decisions(1).collect() == mixture.take(empty_df, 1).collect() == []
    with pytest.raises(ValueError, match="budgets"):
        mixture.decisions(2)
    for weights, budgets in [
        ((), [1]),
        ((1,), []),
        ({"x": -1}, [1]),
        ((1,), [float("nan")]),
    ]:
        with pytest.raises(ValueError, match="needs a budget and a weight"):
            plan_mixture(empty_df, weights, budgets)
