"""Tests for token encoding, the token store and its perfect hash index."""

import os
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import token_encoding
from skyledger.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from skyledger.llm.token_encoding import TextEncoder
from skyledger.llm.token_store import TokenStore, write_token_store
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, sort_rows, random_text
from tests.support import create_df, collect_sorted_rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *"aZs7'.<|é日 \n\t\x1c\x00\u0085\u00a0\u2003\u3000\U0001f600",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoders(name: str) -> tuple[Tokenizer, TextEncoder]:
    return Tokenizer.from_file(get_tokenizer_path(name)), TextEncoder(
        Path(get_tokenizer_path(name)).read_text("utf-8")
    )


def assert_encoding_matches_reference(name, texts):
    tokenizer, encoder = encoders(name)
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_piecewise_encoding_matches_reference_tokenizer(name, texts):
    assert_encoding_matches_reference(name, texts)


def test_pieces_are_reencoded_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(token_encoding, "REMEMBERED_PIECES", 7)
    for seed in (1, 2, 1):
        assert_encoding_matches_reference(BYTE_LEVEL, [random_text(seed, 50), ""])


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 17, 100, 20_000])
def test_hash_is_perfect_and_minimal(count):
    for seed in range(1 if count > 100 else 30):
        keys = np.random.default_rng(seed).integers(0, 2**64, (count, 2), np.uint64)
        assert sorted(
            compute_slots(keys, find_pilots(keys)[compute_buckets(keys, count)], count)
        ) == list(range(count))


def test_duplicate_keys_are_rejected():
    with pytest.raises(ValueError):
        find_pilots(np.ones((2, 2), np.uint64))


def test_store_sorts_by_doc_id_and_supports_key_lookup(scattered, tmp_path):
    rows = sort_rows(
        [(doc_id, random_text(doc_id, doc_id)) for doc_id in range(60)] + EDGE_CASE_ROWS
    )
    expected = [
        encoders(BYTE_LEVEL)[0].encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    store_dir = tmp_path / "a store"
    write_token_store(
        make_documents_df(scattered, rows[::-1]),
        str(store_dir),
        get_tokenizer_path(BYTE_LEVEL),
        2,
    )
    # Simulate a partial file left by an executor that was lost mid-write.
    (store_dir / "shard-000000-lost.bin").write_bytes(b"half a file")
    store = TokenStore.open(str(store_dir))

    assert len(store.shards) > 1
    assert np.concatenate(
        [np.fromfile(store_dir / name, "<u2") for name, _ in store.shards]
    ).tolist() == sum(expected, [])
    fetched_rows = collect_sorted_rows(
        store.fetch(store.keys(scattered)), "start", "doc_id", "ids"
    )
    assert [
        (start, doc_id, np.frombuffer(ids, "<u4").tolist())
        for start, doc_id, ids in fetched_rows
    ] == list(
        zip(
            accumulate(map(len, expected), initial=0),
            (doc_id for doc_id, _ in rows),
            expected,
        )
    )
    assert (
        store.get(None, 1).tolist() == expected[1]
        and store.get(2**62).tolist() == expected[-1]
    )

    lookup_keys_df = create_df(
        scattered,
        "doc_id long, occurrence long",
        [(doc_id, 0) for doc_id in range(58, 500)] + [(5, 1)],
    )
    assert collect_sorted_rows(store.fetch(lookup_keys_df), "doc_id") == [(58,), (59,)]
    with pytest.raises(KeyError):
        store.get(60)


def test_store_handles_32_bit_token_ids_and_empty_input(spark, tmp_path):
    uint32_store = write_token_store(
        make_documents_df(spark, [(1, "")]),
        str(tmp_path / "wide"),
        get_tokenizer_path(BYTE_LEVEL),
        70_000,
    )
    assert uint32_store.get(1).tolist() == [70_000]
    empty_store = write_token_store(
        make_documents_df(spark, []),
        str(tmp_path / "empty"),
        get_tokenizer_path(BYTE_LEVEL),
        2,
    )
    assert (
        empty_store.fetch(uint32_store.keys(spark)).collect()
        == empty_store.keys(spark).collect()
        == []
    )
    with pytest.raises(KeyError):
        empty_store.get(1)
