"""Tests for sort-based exact deduplication."""

import hashlib
import re
from collections import defaultdict

from skyledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, sort_rows, random_text
from tests.support import collect_sorted_rows


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_handles_cross_partition_groups_and_shared_prefixes(scattered):
    prefix = random_text(0, 40)
    rows = [(doc_id, f"{prefix} large") for doc_id in range(1000, 1300)]
    rows += [(doc_id, f"{prefix} {doc_id % 40}") for doc_id in range(200)]
    rows += [
        (300, "a b"),
        (301, "a \t\r\n b"),
        (302, "a\x0bb"),
        (303, " a b"),
        (304, "A b"),
        (305, "a\u00a0b"),
    ]
    rows += [(None, f"{prefix} large"), *EDGE_CASE_ROWS]
    assert collect_sorted_rows(
        find_exact_duplicates(make_documents_df(scattered, rows))
    ) == sort_rows(brute_force_dedup(rows))


def test_keeps_one_unchanged_row_per_text(spark):
    rows = [(2, "a b"), (1, "a\n\nb"), *EDGE_CASE_ROWS]
    expected_rows = {*rows} - {(2, "a b"), (-4, ""), (None, None)}
    assert collect_sorted_rows(
        drop_exact_duplicates(make_documents_df(spark, rows))
    ) == collect_sorted_rows(make_documents_df(spark, expected_rows))


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
