"""Detect training documents that are contaminated with benchmark test items.

The items are indexed, the index is broadcast, and every document is a query against it, so the corpus is scanned but
never shuffled. Retrieval ignores word order; candidates are then verified by n-gram overlap. Each index entry's
threshold is a lower bound on the score of a true match, so the result equals verifying every document-item pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    inline,
    left,
    lit,
    nullifzero,
    octet_length,
    pmod,
    regexp_instr,
    size,
    struct,
    substr,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from skyledger.llm.batches import (
    select_ids_and_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sorted_distinct,
    text_or_empty,
    slice_text_batches,
)
from skyledger.llm.bm25 import Bm25Index, CorpusStatistics
from skyledger.llm.words import (
    PUNCTUATION_TRANSLATION,
    WordHashes,
    ngram_hashes,
    split_words,
)
from skyledger.schemas import BIGINT, DOUBLE, build_schema
from skyledger.sources.scratch import materialize
from skyledger.sources.shipping import ship_library

# Approximate bytes of items per index. A larger benchmark is searched in several passes over the corpus.
INDEX_BYTES = 16 * 2**20

_MEASURES = build_schema(bm25=DOUBLE, question_overlap=DOUBLE, answer_overlap=DOUBLE)
_LEAK = build_schema(build_schema(item_id=BIGINT), _MEASURES)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding that a document leaks a benchmark item. Case and ASCII punctuation are ignored."""

    # Sliding window step in words. Passages are two strides long, and indexed item segments are at most one.
    stride: int = 64
    # N-gram size. An item's word is matched if it is in an n-gram that the document also contains. Shorter items
    # are indistinguishable from ordinary prose and are ignored.
    run_length: int = 4
    # Minimum number of matched words. A shorter item must match in full.
    least_words: int = 10
    # Matched words must also cover a minimum fraction of either one part (question or answer) or the whole item.
    least_part_share: float = 0.8
    least_item_share: float = 0.5
    # A contiguous match of this many words is a leak regardless of the overlap fraction.
    excerpt_length: int = 25


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each ``text`` into ``question`` and ``answer``: at an "Answer:", after a question mark, or halfway."""
    text = text_or_empty()
    midpoint = floor(F.length(text) / 2).cast("int") + 1
    split_candidates = [
        regexp_instr(text, lit(r"(?i)(?<=\s)(?:answer|a)\s*:")),
        regexp_instr(text, lit(r"(?<=\?)\s+[^?\s][^?]*$")),
        F.position(lit(" "), text, midpoint),
    ]
    split_at = coalesce(
        *[nullifzero(position) for position in split_candidates], F.length(text) + 1
    )
    return benchmark.select(
        "item_id",
        left(text, split_at - 1).alias("question"),
        substr(text, split_at).alias("answer"),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return a row per document row and each of the ``items`` (``item_id``, ``question``, ``answer``) that it leaks.

    The columns are ``doc_id``, ``item_id``, the best passage's ``bm25``, and the matched fractions ``question_overlap``
    and ``answer_overlap``, which are 0 for a null or empty part. Null and empty documents never match. Duplicate
    documents and duplicate items each produce their own rows.
    """
    return _with_leaks(select_ids_and_texts(docs), items, rule).select(
        "row.doc_id", inline("leaks")
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the number of distinct leaked items for each input row.

    ``bm25``, ``question_overlap`` and ``answer_overlap`` are each the maximum over those items, or 0 if there are none.
    """
    return _with_leaks(select_ids_and_texts(docs), items, rule).select(
        "row.doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size(array_distinct("leaks.item_id")).cast("long").alias("n_items"),
        *[
            zeroifnull(array_max(f"leaks.{name}")).alias(name)
            for name in _MEASURES.names
        ],
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that leak none of the ``items``."""
    return _with_leaks(docs, items, rule).where(size("leaks") == 0).select("row.*")


def _with_leaks(docs: DataFrame, items: DataFrame, rule: LeakCriteria) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct with an array of its ``leaks``."""
    ship_library(docs.sparkSession)
    text_cols = [text_or_empty(name).alias(name) for name in ("question", "answer")]
    items = items.select(col("item_id").cast("long"), *text_cols)
    (total_bytes,) = items.agg(
        F.sum(octet_length(concat("question", "answer")) + 8)
    ).first()
    n_slices = (total_bytes or 0) // INDEX_BYTES + 1
    result = docs.select(
        struct("*").alias("row"), array().cast(ArrayType(_LEAK)).alias("leaks")
    )
    items = items.withColumn("slice", pmod(xxhash64(*items.columns), n_slices))
    for slice_id, statistics in enumerate(
        _compute_slice_statistics(items, n_slices, rule) if n_slices > 1 else [None]
    ):
        slice_items = items.where(col("slice") == slice_id).toArrow().sort_by("item_id")
        finder = docs.sparkSession.sparkContext.broadcast(
            _LeakFinder(slice_items, rule, statistics)
        )
        leaks = concat(
            "leaks", _search_text_for_leaks(text_or_empty("row.text"), finder)
        )
        result = (materialize(result) if slice_id else result).withColumn(
            "leaks", leaks
        )
    return result


def _compute_slice_statistics(
    items: DataFrame, n_slices: int, rule: LeakCriteria
) -> Iterator[CorpusStatistics]:
    """Yield global BM25 statistics for each ``slice``, with document frequencies for that slice's vocabulary only."""

    def segment_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            qa_pairs = _tokenize_items(pa.table(batch))
            words = [
                [
                    segment.view(np.int64)
                    for segment in _build_index_segments(*pair, rule)
                ]
                for pair in qa_pairs
            ]
            yield pa.record_batch(
                {
                    "slice": batch["slice"],
                    "words": pa.array(words, pa.list_(pa.list_(pa.int64()))),
                }
            )

    by_item = items.mapInArrow(segment_items, "slice long, words array<array<long>>")
    segments = materialize(by_item.withColumn("words", explode("words")))
    n_segments, mean_length = segments.agg(count("*"), avg(size("words"))).first()
    by_word = segments.select(
        "slice", explode(array_distinct("words")).alias("word")
    ).groupBy("word")
    counts = materialize(
        by_word.agg(count("*").alias("holders"), collect_set("slice").alias("slices"))
    )
    for slice_id in range(n_slices):
        words, doc_freqs = (
            counts.where(array_contains("slices", slice_id))
            .select("word", "holders")
            .toArrow()
            .columns
        )
        yield CorpusStatistics(
            n_segments,
            mean_length,
            pd.Series(doc_freqs.to_numpy(), words.to_numpy().view(np.uint64)),
        )


def _search_text_for_leaks(text: Column, finder: Broadcast) -> Column:
    arrow_type = to_arrow_type(ArrayType(_LEAK))

    @arrow_udf(ArrayType(_LEAK))
    def search(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            [leaks for batch in batches for leaks in finder.value.leaks(batch["text"])],
            arrow_type,
        )

    return search(text)


def _tokenize_normalised(texts: pa.Array) -> WordHashes:
    return split_words(pc.utf8_lower(texts), PUNCTUATION_TRANSLATION)


def _tokenize_items(items: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    questions, answers = (
        _tokenize_normalised(items[name].combine_chunks())
        for name in ("question", "answer")
    )
    return [
        (questions.of(item_idx), answers.of(item_idx)) for item_idx in range(len(items))
    ]


def _build_index_segments(
    question: np.ndarray, answer: np.ndarray, rule: LeakCriteria
) -> list[np.ndarray]:
    """Split an item into index segments, concatenating its parts if either is too short to be a leak by itself."""
    if len(question) + len(answer) < rule.run_length:
        return []
    index_separately = min(len(question), len(answer)) >= max(rule.least_words, 1)
    parts = (
        [question, answer] if index_separately else [np.concatenate([question, answer])]
    )
    return [
        segment
        for part in parts
        for segment in np.array_split(part, -(-len(part) // rule.stride))
    ]


def _min_overlap_words(
    segment: np.ndarray, question: np.ndarray, answer: np.ndarray, rule: LeakCriteria
) -> int:
    """Return a segment's matched-word threshold. Every leak of the item meets it for at least one segment."""
    item_length = len(question) + len(answer)
    min_part_words = rule.least_part_share * (
        min(len(question), len(answer)) or item_length
    )
    min_item_words = max(
        min(min_part_words, rule.least_item_share * item_length),
        min(rule.least_words, item_length),
    )
    # At least one segment has an overlap fraction as high as that of the whole item.
    min_segment_words = max(
        math.ceil(min_item_words * len(segment) / item_length - 1e-9), 1
    )
    # A contiguous match either covers a whole segment or spans at most two.
    return min(min_segment_words, math.ceil(rule.excerpt_length / 2))


class _LeakFinder:
    def __init__(
        self,
        items: pa.Table,
        rule: LeakCriteria,
        statistics: CorpusStatistics | None = None,
    ) -> None:
        qa_pairs = _tokenize_items(items)
        self.rule = rule
        self.item_ids = items["item_id"].to_pylist()
        self.items = [np.concatenate(pair) for pair in qa_pairs]
        self.question_lengths = [len(question) for question, _ in qa_pairs]
        segments_by_item = [_build_index_segments(*pair, rule) for pair in qa_pairs]
        self.segments = [
            segment for segments in segments_by_item for segment in segments
        ]
        self.index = None
        if self.segments:
            self.first_entry = lengths_to_offsets(
                np.array([len(segments) for segments in segments_by_item])
            )
            self.item_of = offsets_to_parent_indices(self.first_entry)
            min_words = [
                _min_overlap_words(segment, *qa_pairs[i], rule)
                for segment, i in zip(self.segments, self.item_of)
            ]
            self.index = Bm25Index(
                self.segments, least_words=min_words, statistics=statistics
            )
            ngrams = [ngram_hashes(words, rule.run_length) for words in self.items]
            self.runs = pd.Index(sorted_distinct(np.concatenate(ngrams)))

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's leaks as ``(item_id, bm25, question_overlap, answer_overlap)`` tuples."""
        results = [[] for _ in range(len(texts))]
        if self.index is None:
            return results
        words = _tokenize_normalised(texts)
        for text_idx, item_idx, ngrams in self._retrieve(words):
            is_match = self._quoted(self.items[item_idx], ngrams)
            overlaps = [
                part.sum() / max(len(part), 1)
                for part in np.split(is_match, [self.question_lengths[item_idx]])
            ]
            has_min_overlap = (
                max(overlaps) >= self.rule.least_part_share
                or is_match.mean() >= self.rule.least_item_share
            )
            meets_thresholds = has_min_overlap and is_match.sum() >= min(
                self.rule.least_words, len(is_match)
            )
            if meets_thresholds or (
                is_match.sum() >= self.rule.excerpt_length
                and self._has_excerpt(item_idx, words.of(text_idx))
            ):
                results[text_idx].append(
                    (
                        self.item_ids[item_idx],
                        self._best_score(item_idx, words.of(text_idx)),
                        *overlaps,
                    )
                )
        return results

    def _retrieve(self, words: WordHashes) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the text index and item index of each candidate pair, with the text's n-grams that occur in any item.

        Only words in those n-grams can contribute to a match, so the text's query is restricted to them.
        """
        n = self.rule.run_length
        ngrams = ngram_hashes(words.hashes, n)
        starts = np.flatnonzero(self.runs.get_indexer(ngrams) >= 0)
        text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        is_in_one_text = starts + n <= words.offsets[text_indices + 1]
        starts = starts[is_in_one_text]
        text_indices = text_indices[is_in_one_text]
        query_terms = words.hashes[concat_ranges(starts, np.full_like(starts, n))]
        offsets = np.searchsorted(starts, words.offsets)
        # The threshold is 1, minus a tolerance for floating-point error.
        hits = (
            self.index.search(np.repeat(text_indices, n), query_terms, 1 - 1e-6)
            if len(starts)
            else ()
        )
        for text_idx, item_idx in sorted(
            {(text_idx, self.item_of[segment_idx]) for text_idx, segment_idx, _ in hits}
        ):
            yield text_idx, item_idx, ngrams[
                starts[offsets[text_idx] : offsets[text_idx + 1]]
            ]

    def _quoted(self, item_words: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        n = self.rule.run_length
        return np.convolve(np.isin(ngram_hashes(item_words, n), ngrams), np.ones(n)) > 0

    def _has_excerpt(self, item_idx: int, words: np.ndarray) -> bool:
        length = self.rule.excerpt_length
        return bool(
            np.isin(
                ngram_hashes(self.items[item_idx], length), ngram_hashes(words, length)
            ).any()
        )

    def _best_score(self, item_idx: int, words: np.ndarray) -> float:
        """Return the best BM25 score of an item segment against a passage of ``words``, normalised by its self-score."""
        best_score, stride = 0.0, self.rule.stride
        for segment_idx in range(*self.first_entry[item_idx : item_idx + 2]):
            terms, term_indices = np.unique(
                self.segments[segment_idx], return_inverse=True
            )
            positions = np.flatnonzero(np.isin(words, terms))
            in_stride = np.zeros((max(-(-len(words) // stride), 2), len(terms)), bool)
            in_stride[positions // stride, np.searchsorted(terms, words[positions])] = (
                True
            )
            scores = (in_stride[:-1] | in_stride[1:]) @ np.bincount(
                term_indices, self.index.word_shares[segment_idx]
            )
            best_score = max(best_score, float(scores.max()))
        return best_score
