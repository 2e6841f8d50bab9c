"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import bm25, decontamination
from skyledger.llm.bm25 import Bm25Index
from skyledger.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_items,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, sort_rows, random_text
from tests.support import create_df, collect_sorted_rows

ITEM_SCHEMA = "item_id long, question string, answer string"
QUESTION = random_text(1, 20)
ANSWER = random_text(2, 12)
ESSAY = random_text(3, 300)
ITEMS = [
    (1, QUESTION, ANSWER),
    (2, ESSAY, None),
    (3, "Yes", "no"),
    (None, None, ""),
    (4, "Wer zählt die", "Äpfel?"),
]


def brute_force_bm25(entries, query):
    doc_freq = Counter(word for entry in entries for word in set(entry))
    avg_length = sum(map(len, entries)) / len(entries)
    for entry in entries:
        weights = {
            word: math.log(
                1 + (len(entries) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / avg_length))
            )
            for word, term_freq in Counter(entry).items()
        }
        yield sum(weights.get(word, 0) for word in set(query)) / sum(weights.values())


@pytest.mark.parametrize(
    "threshold, block_size", [(0.11, 4), (0.41, 1), (0.41, 7), (0.81, 200)]
)
def test_bm25_pruning_keeps_all_entries_above_threshold(
    threshold, block_size, monkeypatch
):
    monkeypatch.setattr(bm25, "BOUNDS_AT_A_TIME", 2000)
    rng = np.random.default_rng(block_size)
    entries, queries = (
        [rng.zipf(1.3, rng.integers(1, 40)).astype(np.uint64) for _ in range(90)]
        for _ in range(2)
    )
    expected = {
        (query_id, entry_id): score
        for query_id, words in enumerate(queries)
        for entry_id, score in enumerate(
            brute_force_bm25([entry.tolist() for entry in entries], words.tolist())
        )
        if score >= threshold
    }
    query_ids = np.repeat(np.arange(len(queries)), [len(query) for query in queries])
    hits = list(
        Bm25Index(entries, block_size=block_size).search(
            query_ids, np.concatenate(queries), threshold
        )
    )
    assert len(hits) == len(expected) > 0
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 800])
def test_finds_leaks_at_any_offset(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    item_text = f"{QUESTION} {ANSWER}"
    rows = [
        (
            offset,
            f"{random_text(10, offset)} {item_text} {random_text(11, offset % 3 * 50)}",
        )
        for offset in range(0, 200, 7)
    ]
    expected = [(doc_id, 1, 1.0, 1.0) for doc_id, _ in rows]
    rows += [
        (300, random_text(12, 60_000) + "\n" + item_text.upper().replace(" ", ",\n")),
        (301, f"{random_text(13, 40)} {QUESTION} {random_text(14, 40)}"),
        (302, item_text.replace(QUESTION.split()[9], "changed")),
        (303, f"{random_text(15, 33)} {ESSAY}"),
        (304, "WER ZÄHLT DIE ÄPFEL"),
        (400, " ".join(sorted(item_text.split()))),
        (401, " ".join(item_text.split()[:8])),
        (402, "Yes no"),
    ]
    expected += [
        (300, 1, 1.0, 1.0),
        (301, 1, 1.0, 0.0),
        (302, 1, 0.95, 1.0),
        (303, 2, 1.0, 0.0),
        (304, 4, 1.0, 1.0),
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, rows + EDGE_CASE_ROWS),
        create_df(spark, ITEM_SCHEMA, ITEMS),
    )
    assert (
        collect_sorted_rows(
            leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap"
        )
        == expected
    )


def brute_force_overlaps(text, question, answer):
    """Return the question and answer overlap ratios if ``text`` leaks the item, else None. Bypasses retrieval."""
    words = f"{question} {answer}".split()
    question_length = len(question.split())

    def find_ngram_matches(n):
        return [
            start
            for start in range(len(words) - n + 1)
            if f" {' '.join(words[start : start + n])} " in f" {text} "
        ]

    matched_positions = {
        start + offset for start in find_ngram_matches(4) for offset in range(4)
    }
    question_matches = sum(position < question_length for position in matched_positions)
    overlaps = question_matches / max(question_length, 1), (
        len(matched_positions) - question_matches
    ) / max(len(words) - question_length, 1)
    meets_threshold = len(matched_positions) >= min(10, len(words)) and (
        max(overlaps) >= 0.8 or len(matched_positions) >= len(words) / 2
    )
    return overlaps if meets_threshold or find_ngram_matches(25) else None


@pytest.mark.parametrize("vocabulary", [12, 5000])
def test_find_leaks_matches_brute_force(spark, vocabulary):
    sizes = [
        (15, 45),
        (45, 15),
        (12, 200),
        (150, 2),
        (0, 30),
        (3, 3),
        (10, 10),
        (140, 140),
    ]
    items = [
        (n, random_text(20 + n, q, vocabulary), random_text(40 + n, a, vocabulary))
        for n, (q, a) in enumerate(sizes)
    ]
    texts = []
    for _, question, answer in items:
        words = f"{question} {answer}".split()
        texts += [
            question,
            answer,
            f"{random_text(60, 100)} {question} {random_text(61, 100)}",
        ]
        texts += [
            " ".join(words[start : start + length])
            for length in (9, 10, 12, 25, 30)
            for start in range(0, len(words), 7)
        ]
        texts += [
            f" {random_text(62, 130)} ".join(
                " ".join(words[start : start + 4]) for start in range(0, len(words), 7)
            )
        ]
    expected = [
        (doc_id, item_id, *overlaps)
        for doc_id, text in enumerate(texts)
        for item_id, question, answer in items
        if (overlaps := brute_force_overlaps(text, question, answer))
    ]
    assert (0, 0, 1.0, 0.0) in expected
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)), create_df(spark, ITEM_SCHEMA, items)
    )
    assert (
        collect_sorted_rows(
            leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap"
        )
        == expected
    )


def test_contiguous_excerpt_of_long_item_is_a_leak(spark):
    words = ESSAY.split()
    excerpts = [
        words[10:129],
        words[76:225],
        words[138:163],
        words[10:34],
        [*words[10:30], "aside", *words[27:47]],
    ]
    docs_df = make_documents_df(
        spark,
        enumerate(
            f"{random_text(16, 55)} {' '.join(excerpt)} {random_text(17, 90)}"
            for excerpt in excerpts
        ),
    )
    leaks_df = find_leaks(
        docs_df,
        create_df(
            spark, ITEM_SCHEMA, [(1, " ".join(words[:150]), " ".join(words[150:]))]
        ),
    )
    assert collect_sorted_rows(
        leaks_df, "doc_id", "question_overlap", "answer_overlap"
    ) == [
        (0, 119 / 150, 0.0),
        (1, 74 / 150, 75 / 150),
        (2, 12 / 150, 13 / 150),
    ]


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 500])
def test_scores_do_not_depend_on_the_number_of_passes(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    items = [
        (n, random_text(70 + n, 20, 60), random_text(80 + n, 15 + 6 * n, 60))
        for n in range(8)
    ]
    entries = [part.split() for _, *parts in items for part in parts]
    excerpts = [question[:17] for question in entries[::2]]
    expected = [
        max(list(brute_force_bm25(entries, words))[2 * n : 2 * n + 2])
        for n, words in enumerate(excerpts)
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, excerpts)))
    leaks_df = find_leaks(
        docs_df,
        create_df(spark, ITEM_SCHEMA, [*items, (8, "Yes", "no"), (None, None, "")]),
    )
    assert dict(collect_sorted_rows(leaks_df, "doc_id", "bm25")) == pytest.approx(
        dict(enumerate(expected))
    )


def test_flags_and_drops_only_contaminated_rows_despite_duplicate_ids(scattered):
    contaminated_rows = [
        (900, QUESTION),
        (900, QUESTION),
        (None, f"{QUESTION} {ESSAY}"),
    ]
    docs_df = make_documents_df(scattered, EDGE_CASE_ROWS + contaminated_rows)
    items_df = create_df(scattered, ITEM_SCHEMA, ITEMS * 2)
    assert collect_sorted_rows(
        flag_contaminated(docs_df, items_df), "doc_id", "contaminated", "n_items"
    ) == sort_rows(
        [(doc_id, False, 0) for doc_id, _ in EDGE_CASE_ROWS]
        + [(900, True, 1), (900, True, 1), (None, True, 2)]
    )
    assert collect_sorted_rows(
        drop_contaminated(docs_df, items_df)
    ) == collect_sorted_rows(make_documents_df(scattered, EDGE_CASE_ROWS))


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, QUESTION)]), create_df(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            make_documents_df(spark, []), create_df(spark, ITEM_SCHEMA, ITEMS)
        ).collect()
        == []
    )


def test_splits_text_into_question_and_answer(spark):
    texts = [
        "Q: Why? Really? Answer: So.",
        "Who? Or what? Nobody.",
        "one two three four",
        "word",
        None,
    ]
    assert collect_sorted_rows(
        split_items(create_df(spark, "item_id long, text string", enumerate(texts)))
    ) == [
        (0, "Q: Why? Really? ", "Answer: So."),
        (1, "Who? Or what?", " Nobody."),
        (2, "one two three", " four"),
        (3, "word", ""),
        (4, "", ""),
    ]
