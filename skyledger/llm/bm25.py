"""A BM25 inverted index that finds every document above a threshold using block-max WAND (Ding and Suel, 2011).

Each search step is vectorized across a batch of queries. Blocks are fixed ranges of document indices shared by all
terms, so a query's upper bound for a block is a single sum.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from skyledger.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sorted_distinct,
    split_ranges_by_size,
)

# Approximate number of block upper bounds held in memory per batch of queries.
BOUNDS_AT_A_TIME = 2**20


class CorpusStatistics(NamedTuple):
    """Corpus-wide BM25 statistics, for an index that holds only a subset of the documents."""

    size: int
    mean_length: float
    # Document frequency, indexed by word hash.
    holders: pd.Series


class Bm25Index:
    """Inverted index over ``docs``, each a non-empty array of word hashes.

    BM25 scores are normalized by the document's self-score, so that one threshold suits documents of any length.
    If ``least_words`` gives a minimum word count per document, scores are instead normalized by the lowest score that
    many of its words can produce, so any query matching at least that many words scores at least 1 in ``search``.
    """

    def __init__(
        self,
        docs: Sequence[np.ndarray],
        k1: float = 1.2,
        b: float = 0.75,
        block_size: int = 4,
        least_words: Sequence[int] | None = None,
        statistics: CorpusStatistics | None = None,
    ) -> None:
        self.size = len(docs)
        self.block_size = block_size
        self.block_count = -(-len(docs) // block_size)
        lengths = np.array([len(doc) for doc in docs])
        words = np.concatenate(docs)
        self.terms = pd.Index(sorted_distinct(words))
        # Postings are encoded as term * (size + 1) + doc to share one sorted array. Each list ends in sentinel `size`.
        occurrences = self.terms.get_indexer(words) * (
            self.size + 1
        ) + offsets_to_parent_indices(lengths_to_offsets(lengths))
        postings, posting_indices, term_freq = np.unique(
            occurrences, return_inverse=True, return_counts=True
        )
        term, doc = np.divmod(postings, self.size + 1)

        doc_freq = np.bincount(term)
        corpus_size, mean_length, doc_freq_by_word = statistics or CorpusStatistics(
            self.size, lengths.mean(), pd.Series(doc_freq, self.terms)
        )
        corpus_doc_freq = doc_freq_by_word.loc[self.terms].to_numpy()
        idf = np.log(
            1 + (corpus_size - corpus_doc_freq + 0.5) / (corpus_doc_freq + 0.5)
        )
        weights = (
            idf[term]
            * term_freq
            * (k1 + 1)
            / (term_freq + k1 * (1 - b + b * lengths[doc] / mean_length))
        )
        weights /= np.bincount(doc, weights)[doc]
        # Each word's share of its document's self-score. A term's weight is split evenly across its occurrences.
        self.word_shares = np.split(
            (weights / term_freq)[posting_indices], lengths_to_offsets(lengths)[1:-1]
        )
        if least_words is not None:
            min_scores = np.array(
                [
                    np.sort(shares)[:count].sum()
                    for shares, count in zip(self.word_shares, least_words)
                ]
            )
            # Clip at 1: that weight is already enough for a match, and larger ones would reduce precision in the sums.
            weights = np.minimum(weights / min_scores[doc], 1)

        list_offsets = lengths_to_offsets(doc_freq)
        self.list_maxima = np.maximum.reduceat(weights, list_offsets[:-1])
        self.postings = np.insert(
            postings,
            list_offsets[1:],
            np.arange(len(doc_freq)) * (self.size + 1) + self.size,
        )
        self.weights = np.insert(weights, list_offsets[1:], 0)
        blocks, block_starts = np.unique(
            term * self.block_count + doc // block_size, return_index=True
        )
        self.blocks = blocks % self.block_count
        self.block_maxima = np.maximum.reduceat(weights, block_starts)
        self.block_offsets = lengths_to_offsets(np.bincount(blocks // self.block_count))

    def search(
        self, query_ids: np.ndarray, words: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, doc, score) that reaches ``threshold``. ``query_ids`` maps each word to its query."""
        terms = self.terms.get_indexer(words)
        query_ids, terms = np.divmod(
            sorted_distinct((query_ids * len(self.terms) + terms)[terms >= 0]),
            len(self.terms),
        )
        offsets = np.flatnonzero(np.diff(query_ids, prepend=-1, append=-1))
        cost = (
            np.diff(lengths_to_offsets(np.diff(self.block_offsets)[terms])[offsets])
            + self.block_count
        )
        for start, end in split_ranges_by_size(cost, BOUNDS_AT_A_TIME):
            batch = offsets[start : end + 1]
            for query, doc, score in self._search(
                batch - batch[0], terms[batch[0] : batch[-1]], threshold - 1e-9
            ):
                yield int(query_ids[batch[query]]), doc, score

    def _search(
        self, offsets: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        next_block = self._next_live_blocks(offsets, terms, threshold)
        active = np.arange(len(offsets) - 1)
        position = np.zeros(len(offsets) - 1, np.int64)
        while True:
            # Shallow advance: skip blocks whose upper bound is below the threshold, without reading postings.
            position = np.maximum(
                position,
                next_block[active, position // self.block_size] * self.block_size,
            )
            active = active[position < self.size]
            position = position[position < self.size]
            if not len(active):
                return
            lengths = offsets[active + 1] - offsets[active]
            term = terms[concat_ranges(offsets[active], lengths)]
            query_offsets = lengths_to_offsets(lengths)
            query_idx = offsets_to_parent_indices(query_offsets)
            # Deep advance: move each term's cursor to its first posting at or after the current position.
            cursor = np.searchsorted(
                self.postings, term * (self.size + 1) + position[query_idx]
            )
            doc = self.postings[cursor] - term * (self.size + 1)
            pivot = self._pivots(query_offsets, query_idx, term, doc, threshold)
            # A document is scored only when no cursor is behind the pivot. Otherwise all cursors skip ahead to it.
            is_aligned = (np.minimum.reduceat(doc, query_offsets[:-1]) == pivot) & (
                pivot < self.size
            )
            scores = np.add.reduceat(
                self.weights[cursor] * (doc == pivot[query_idx]), query_offsets[:-1]
            )
            is_hit = is_aligned & (scores >= threshold)
            yield from zip(
                active[is_hit].tolist(), pivot[is_hit].tolist(), scores[is_hit].tolist()
            )
            position = pivot + is_aligned

    def _pivots(
        self,
        query_offsets: np.ndarray,
        query_idx: np.ndarray,
        term: np.ndarray,
        doc: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        """Return each query's pivot: the first document where the cumulative term upper bounds reach the threshold."""
        order = np.argsort(query_idx * (self.size + 1) + doc)
        cumulative_bounds = np.concatenate(
            [[0], np.cumsum(self.list_maxima[term[order]])]
        )
        pivot_idx = (
            np.searchsorted(
                cumulative_bounds, cumulative_bounds[query_offsets[:-1]] + threshold
            )
            - 1
        )
        return np.where(
            pivot_idx < query_offsets[1:],
            doc[order.take(pivot_idx, mode="clip")],
            self.size,
        )

    def _next_live_blocks(
        self, offsets: np.ndarray, terms: np.ndarray, threshold: float
    ) -> np.ndarray:
        """For each query and block, return the first block at or after it whose upper bound reaches the threshold."""
        starts = self.block_offsets[terms]
        width = self.block_count + 1
        lengths = self.block_offsets[terms + 1] - starts
        block_idx = concat_ranges(starts, lengths)
        flat_idx = (
            np.repeat(offsets_to_parent_indices(offsets) * width, lengths)
            + self.blocks[block_idx]
        )
        upper_bound = np.bincount(
            flat_idx, self.block_maxima[block_idx], (len(offsets) - 1) * width
        ).reshape(-1, width)
        candidate_blocks = np.where(
            upper_bound >= threshold, np.arange(width), self.block_count
        )
        return np.minimum.accumulate(candidate_blocks[:, ::-1], axis=1)[:, ::-1]
