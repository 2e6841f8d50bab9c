"""Tests for the Jaccard self-join, checked against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import jaccard_join, shingles
from skyledger.llm.cores import is_in_core
from skyledger.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_similar_documents,
)
from skyledger.llm.shingles import PrefixFilter, build_shingle_sets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    tokenize_words,
)
from tests.support import get_physical_plan, collect_sorted_rows


def brute_force_components(rows, config):
    n = config.shingle_words
    threshold = Fraction(str(config.threshold))
    tokenized_docs = [tokenize_words(text) for _, text in rows]
    shingle_sets = [
        (
            {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
            if words
            else set()
        )
        for words in tokenized_docs
    ]
    components = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(
        [
            index
            for index, shingle_set in enumerate(shingle_sets)
            if shingle_set and rows[index][0] is not None
        ],
        2,
    ):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if intersection_size >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    return sort_rows(
        (doc_id, len(shingle_set), min(rows[member][0] for member in component), degree)
        for (doc_id, _), shingle_set, component, degree in zip(
            rows, shingle_sets, components, degrees
        )
    )


def make_near_duplicate_groups():
    """Generate documents by successive small edits, so that many pairs fall on either side of any threshold."""
    rng = random.Random(0)
    texts = [
        random_text(seed, length, vocabulary=40)
        for seed, length in enumerate((1, 2, 3, 11, 12, 30, 60, 60, 90))
    ]
    for _ in range(200):
        words = rng.choice(texts).split()
        position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[position : position + rng.randrange(2)] = rng.choice(
            [[], [f"W{rng.randrange(99)}"]]
        )
        texts.append(rng.choice(" \n").join(words))
    texts += [
        f"{random_text(50, 25)} {random_text(seed, seed % 5)}" for seed in range(60)
    ]
    return list(zip(rng.sample(range(800), len(texts)), texts)) + [
        (900, texts[6]),
        (None, texts[6]),
        *EDGE_CASE_ROWS,
    ]


def test_components_and_link_counts_are_exact_with_small_blocks(scattered, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 6)
    rows = make_near_duplicate_groups()
    config = SimilarityConfig(3, 0.9, frequent_shingles=60)
    result_df = cluster_similar_documents(make_documents_df(scattered, rows), config)
    assert collect_sorted_rows(result_df.drop("text_hash")) == brute_force_components(
        rows, config
    )


def test_components_are_exact_when_connected_pairs_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 2)
    rows = make_near_duplicate_groups()
    config = SimilarityConfig(frequent_shingles=0)
    result_df = cluster_similar_documents(
        make_documents_df(spark, rows), config, count_links=False
    )
    assert collect_sorted_rows(result_df.drop("text_hash")) == [
        row[:3] for row in brute_force_components(rows, config)
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(3, 4)])
def test_all_pairs_in_core_meet_jaccard_threshold(threshold):
    centre = np.arange(8)
    subsets = (
        subset for size in range(1, 13) for subset in combinations(range(12), size)
    )
    core = [
        set(subset)
        for subset in subsets
        if is_in_core(np.array(subset), centre, threshold)
    ]
    assert len(core) > 8 and all(
        len(a & b) >= threshold * len(a | b) for a, b in combinations(core, 2)
    )


def make_edited_copies(seed, num_copies, edit_counts):
    """Generate copies of one text, each with a few words replaced."""
    rng, texts = random.Random(seed), []
    for _ in range(num_copies):
        words = random_text(seed, 150).split()
        for _ in range(rng.choice(edit_counts)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(20)}"
        texts.append(" ".join(words))
    return texts


def test_link_counts_are_exact_inside_and_outside_cores(scattered, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 16)
    texts = make_edited_copies(1, 200, (0, 1, 1, 1, 2, 3)) + make_edited_copies(
        2, 60, (1, 2)
    )
    rows = [*enumerate(texts), *enumerate(texts[5:25]), (None, texts[0])]
    config = SimilarityConfig(3, 0.9)
    result_df = cluster_similar_documents(make_documents_df(scattered, rows), config)
    assert collect_sorted_rows(result_df.drop("text_hash")) == brute_force_components(
        rows, config
    )


def test_counts_links_in_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    probe_counts = []
    original_compare_blocks = jaccard_join._compare_blocks

    def compare_blocks_spy(*args):
        probe_counts.append(
            args[-1]
            .filter("is_probe")
            .groupBy("anchor")
            .count()
            .agg({"count": "max"})
            .first()[0]
            or 0
        )
        return original_compare_blocks(*args)

    monkeypatch.setattr(jaccard_join, "_compare_blocks", compare_blocks_spy)
    result_df = cluster_similar_documents(
        make_documents_df(spark, enumerate(make_edited_copies(1, 5000, (1,)))),
        SimilarityConfig(3, 0.9),
    )
    assert collect_sorted_rows(result_df, "doc_id", "component_id", "n_links") == [
        (doc_id, 0, 4999) for doc_id in range(5000)
    ]
    assert max(probe_counts) <= jaccard_join.BLOCK_NODES


def test_extra_prefix_orderings_prune_candidates_without_losing_links(monkeypatch):
    shingle_sets = build_shingle_sets(
        pa.array(
            [text for _, text in make_near_duplicate_groups() if text and text.strip()][
                :200
            ]
        ),
        1,
    )
    pairs = np.array(np.triu_indices(len(shingle_sets), 1))
    candidate_counts = []
    original_compare = shingles._compare
    monkeypatch.setattr(
        shingles,
        "_compare",
        lambda *args: candidate_counts.append(args[1].shape[1])
        or original_compare(*args),
    )

    def run_join(num_orderings):
        prefix_filter = PrefixFilter(
            Fraction(9, 10), num_orderings, np.array([], np.uint64)
        )
        linked_pairs = prefix_filter.linked_pairs(
            shingle_sets,
            pairs,
            np.concatenate(prefix_filter.prefixes(shingle_sets, 1)[0]),
        )
        return linked_pairs.tolist(), candidate_counts[-1]

    (baseline_links, baseline_comparisons), (filtered_links, filtered_comparisons) = (
        run_join(1),
        run_join(4),
    )
    assert (
        baseline_links == filtered_links
        and 0 < len(baseline_links[0]) <= filtered_comparisons < baseline_comparisons
    )


def test_keeps_one_unchanged_row_per_cluster_and_shuffles_texts_once(scattered):
    base_text = random_text(1, 200)
    rows = [
        (3, base_text),
        (2, f"{base_text} more"),
        (4, base_text.upper()),
        (5, random_text(2, 200)),
        *EDGE_CASE_ROWS,
    ]
    expected_rows = {*rows} - {rows[0], rows[2]}
    result_df = drop_near_duplicates(make_documents_df(scattered, rows))
    # One exchange shuffles the texts, and the other shuffles the IDs to drop.
    assert get_physical_plan(result_df).count("hashpartitioning") == 2
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        make_documents_df(scattered, expected_rows)
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        cluster_similar_documents(empty_df).collect()
        == drop_near_duplicates(empty_df).collect()
        == []
    )
    assert collect_sorted_rows(
        cluster_similar_documents(make_documents_df(spark, [(1, None)])).drop(
            "text_hash"
        )
    ) == [(1, 0, 1, 0)]
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
