"""Shingle sets, prefix filtering under multiple global orderings, and block-wise set comparison."""

from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from skyledger.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sorted_distinct,
)
from skyledger.llm.words import mix64, ngram_hashes, split_words

# A token is a shingle's sort key in one ordering. Tokens of frequent shingles start at this offset, so they sort last.
FREQUENT = 2**62
# Postings extend a set's prefix by one token, plus one more for every TOKENS_PER_EXTRA prefix tokens.
TOKENS_PER_EXTRA = 5
# Chunk size for pair comparisons, in 64-bit bitset words.
WORDS_AT_A_TIME = 2**17


def build_shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's distinct word n-gram hashes. A text under ``n`` words has one shingle, or none if blank."""
    words = split_words(texts)
    ngrams = ngram_hashes(words.hashes, n)
    return [
        (
            sorted_distinct(ngrams[start : end - n + 1])
            if end - start >= n
            else ngram_hashes(words.hashes[start:end], end - start)
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def set_digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


class PrefixFilter:
    """Prefix filter: sets with Jaccard similarity >= ``threshold`` share a prefix token under every global ordering.

    Each ordering is a different pseudo-random permutation, except that frequent shingles always sort last. The first
    ordering ranks ``frequent_shingles`` as given, from least to most frequent.
    """

    def __init__(
        self, threshold: Fraction, num_orderings: int, frequent_shingles: np.ndarray
    ) -> None:
        self.shared, self.whole = threshold.as_integer_ratio()
        self.orders = num_orderings
        self.frequent = pd.Index(frequent_shingles)

    def prefixes(
        self,
        sets: Sequence[np.ndarray],
        num_orderings: int,
        extra_tokens: np.ndarray | int = 0,
    ) -> list[list[np.ndarray]]:
        """Return each set's prefix (its lowest tokens, sorted) under each of the first ``num_orderings`` orderings."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        spans = list(
            zip(
                pairwise(lengths_to_offsets(sizes)),
                sizes - self._least_overlap(sizes) + 1 + extra_tokens,
            )
        )
        frequency_rank = self.frequent.get_indexer(shingles)
        result = []
        for ordering in range(num_orderings):
            hashes = (mix64(shingles, ordering) >> 2).view(np.int64)
            tokens = np.where(
                frequency_rank < 0,
                hashes,
                FREQUENT + (hashes if ordering else frequency_rank),
            )
            result.append(
                [np.sort(tokens[start:end])[:length] for (start, end), length in spans]
            )
        return result

    def postings(
        self, sets: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return set indices and four posting columns, with one row per extended-prefix token in the first ordering.

        Prefixes extended by n tokens must share n more tokens (Wang, Li and Feng, 2012), which rarely happens by
        chance. A set can therefore have a match only if ``needed`` of its tokens also occur in a set whose ``size`` is
        at most the token's ``largest_partner``, and vice versa.
        """
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        extra_tokens = self._extra_tokens(sizes * self.whole // self.shared)
        (prefixes,) = self.prefixes(sets, 1, extra_tokens)
        lengths = np.array([len(prefix) for prefix in prefixes])
        set_indices = offsets_to_parent_indices(lengths_to_offsets(lengths))
        max_overlap = sizes[set_indices] - np.maximum(
            concat_ranges(-extra_tokens, lengths), 0
        )
        return set_indices, {
            "token": np.concatenate(prefixes),
            "size": sizes[set_indices],
            "largest_partner": max_overlap * (self.whole + self.shared) // self.shared
            - sizes[set_indices],
            "needed": np.minimum(
                self._extra_tokens(sizes) + 1, self._least_overlap(sizes)
            )[set_indices],
        }

    def linked_pairs(
        self, sets: Sequence[np.ndarray], pairs: np.ndarray, assigned_tokens: np.ndarray
    ) -> np.ndarray:
        """Return the ``pairs`` of set indices that pass every prefix filter and meet the Jaccard threshold.

        A pair is kept only if its first shared token in the first ordering is in ``assigned_tokens``, so it is emitted
        once even if it is a candidate several times.
        """
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        pairs = pairs[
            :,
            sizes[pairs].min(axis=0) * self.whole
            >= sizes[pairs].max(axis=0) * self.shared,
        ]
        if not pairs.size:
            return pairs
        first_prefixes, *other_prefixes = self.prefixes(sets, self.orders)
        tokens, bits = _build_bitsets(first_prefixes)
        is_assigned = np.append(np.isin(tokens, assigned_tokens), False)
        pairs = pairs[:, is_assigned[_compare(bits, pairs, _lowest_set_bit)]]
        for prefixes in other_prefixes:
            if pairs.size:
                pairs = pairs[
                    :, _compare(_build_bitsets(prefixes)[1], pairs, _bit_count) > 0
                ]
        if not pairs.size:
            return pairs
        overlap = _compare(_build_bitsets(sets)[1], pairs, _bit_count)
        return pairs[
            :,
            overlap * self.whole >= (sizes[pairs].sum(axis=0) - overlap) * self.shared,
        ]

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.shared // self.whole)

    def _extra_tokens(self, sizes: np.ndarray) -> np.ndarray:
        return (sizes - self._least_overlap(sizes)) // TOKENS_PER_EXTRA + 1


def _build_bitsets(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted values that occur in more than one set, and each set's membership bitset over those values."""
    values, value_indices, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    mask = is_shared[value_indices]
    row = offsets_to_parent_indices(
        lengths_to_offsets([len(value_set) for value_set in sets])
    )[mask]
    column = (np.cumsum(is_shared) - 1)[value_indices[mask]]
    bits = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bits.ravel(),
        row * bits.shape[1] + column // 64,
        np.uint64(1) << (column % 64).astype(np.uint64),
    )
    return values[is_shared], bits


def _compare(
    bits: np.ndarray, pairs: np.ndarray, measure: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``measure`` to the intersection of each pair's bitsets."""
    chunk_size = max(WORDS_AT_A_TIME // bits.shape[1], 1)
    chunks = (
        pairs[:, start : start + chunk_size]
        for start in range(0, pairs.shape[1], chunk_size)
    )
    return np.concatenate(
        [
            measure(bits.take(left, axis=0) & bits.take(right, axis=0))
            for left, right in chunks
        ]
    )


def _bit_count(rows: np.ndarray) -> np.ndarray:
    return np.bitwise_count(rows).sum(axis=1, dtype=np.int64)


def _lowest_set_bit(rows: np.ndarray) -> np.ndarray:
    """Return the index of each row's lowest set bit, or -1 if no bit is set."""
    word_index = (rows != 0).argmax(axis=1)
    word = rows[np.arange(len(rows)), word_index]
    return np.where(
        word == 0, -1, 64 * word_index + np.bitwise_count(~word & (word - 1))
    )
