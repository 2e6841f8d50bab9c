"""Tests for word tokenization, word hashing and the underlying array helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.batches import concat_ranges, slice_text_batches
from skyledger.llm.frequent import select_most_frequent
from skyledger.llm.words import PUNCTUATION_TRANSLATION, ngram_hashes, split_words
from tests.llm.support import tokenize_words
from tests.support import create_df

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "A",
        "b",
        "é",
        "É",
        "\x00",
        " ",
        "\t",
        "\r",
        "\x1c",
        "\u00a0",
        "abcdefg",
        "x" * 15,
    ]
)


@settings(deadline=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
def test_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in tokenize_words(text)]
    assert words.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * position + "b" + "a" * (length - position - 1)
        for length in range(1, 50)
        for position in range(length)
    ]
    assert len(set(split_words(pa.array(variants)).hashes)) == len(variants)


def test_punctuation_can_delimit_words_and_ngram_hashes_are_order_sensitive():
    words = split_words(
        pa.array(["It's (a) test.", "it s a TEST", "a test it s"]),
        PUNCTUATION_TRANSLATION,
    )
    punctuated, unpunctuated, reordered = (
        ngram_hashes(words.of(text_index), 4).tolist() for text_index in range(3)
    )
    assert punctuated == unpunctuated != reordered


def test_batch_slicing_does_not_split_texts():
    texts = ["a" * size for size in (0, 30, 500, 30, 30, 30, 30)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})], 100)
    ]
    assert sum(slices, []) == texts
    assert all(sum(map(len, batch_texts[:-1])) < 100 for batch_texts in slices)
    assert concat_ranges(np.array([5, 9, 2]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        2,
        3,
        4,
    ]


def test_select_most_frequent_never_exceeds_limit(spark):
    counts_df = create_df(
        spark, "word string, count long", [("a", 9), ("b", 5), ("c", 5), ("d", 1)]
    )
    top_words = [
        "".join(
            sorted(select_most_frequent(counts_df, "count", limit)["word"].to_pylist())
        )
        for limit in (0, 2, 3, 4)
    ]
    assert top_words == ["", "a", "abc", "abcd"]
