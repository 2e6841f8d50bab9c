"""Document scoring with a hashed maximum-entropy language model trained on the corpus itself.

P(token | history) = P(outcome | history) * P(token | outcome). The most frequent tokens get dedicated outcomes, and the
rest are hashed into shared ones. The first factor is the ``MaxEnt`` model. The second comes from exact token counts,
which stay distributed: only the most frequent tokens (the head) are broadcast, and rare tokens are looked up by a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.batches import (
    select_ids_and_texts,
    map_rows,
    lengths_to_offsets,
    slice_text_batches,
)
from skyledger.llm.frequent import select_most_frequent
from skyledger.llm.maxent import END_TOKEN, NUM_OUTCOMES, WIDTH, MaxEnt, Optimiser
from skyledger.llm.words import WordHashes, split_words
from skyledger.sources.scratch import materialize

# Additive smoothing for the unigram baseline, applied to every known token and to a single unknown token.
BASE_SMOOTHING = 0.1
COUNTING_BYTES = 2**24
# Target number of tokens per task, to amortise the cost of each task emitting a full gradient table.
TOKENS_PER_GRADIENT = 2**22
GRADIENT_TASKS_PER_CORE = 4
# Gradients are aggregated in chunks of this many weight table rows.
PIECE_ROWS = 128


@dataclass(frozen=True)
class Vocabulary:
    """Training token statistics with absolute discounting: a count c is adjusted to c - ``discount`` + ``floor``.

    The discounted mass is redistributed evenly over the known tokens and the estimated number of unseen tokens
    (Chao, 1984), giving each a pseudo-count of ``floor``.
    """

    total: int
    distinct: int
    discount: float
    floor: float
    # The most frequent tokens and their training counts, sorted by descending count.
    head: pd.Index
    head_counts: np.ndarray

    @property
    def own_outcomes(self) -> int:
        return min(np.count_nonzero(self.head_counts), NUM_OUTCOMES // 2)

    def outcomes(self, tokens: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Map each token to its outcome, given its rank in the head (-1 if absent)."""
        num_dedicated = self.own_outcomes
        return np.where(
            (ranks >= 0) & (ranks < num_dedicated),
            ranks,
            num_dedicated + tokens.view(np.int64) % (NUM_OUTCOMES - num_dedicated),
        )


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    # One row per hashed training ``token``, with its ``count``.
    counts: DataFrame
    maxent: MaxEnt

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities of the text for each input row.

        ``score`` comes from the model, and ``base_score`` from unigram counts with ``BASE_SMOOTHING``. Null or empty
        text is scored as just the end token. Rows with a null or duplicate id are scored like any other.
        """
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.vocabulary, self.maxent)
        )
        vocab = self.vocabulary
        schema = "doc_id long, n_tokens long, known long, base double, model double, rare array<long>"
        scored = select_ids_and_texts(docs).mapInArrow(
            partial(_score_head_tokens, model_broadcast), schema
        )
        head_scores = materialize(
            scored.withColumn("row", monotonically_increasing_id())
        )

        # Every token starts with the unknown-token score, and known tokens add a count-based adjustment.
        count = col("count")
        rare_tokens = head_scores.select("row", explode("rare").alias("token")).join(
            self.counts, "token"
        )
        rare_scores = rare_tokens.groupBy("row").agg(
            F.count("*").alias("rare_known"),
            F.sum(log10(1 + count / BASE_SMOOTHING)).alias("rare_base"),
            F.sum(log10(1 + (count - vocab.discount) / vocab.floor)).alias(
                "rare_model"
            ),
        )
        known, base, model = (
            col(name) + zeroifnull(f"rare_{name}")
            for name in ("known", "base", "model")
        )
        base_unknown = math.log10(
            BASE_SMOOTHING / (vocab.total + BASE_SMOOTHING * (vocab.distinct + 1))
        )
        return head_scores.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            known.alias("n_known"),
            (base + col("n_tokens") * base_unknown).alias("base_score"),
            (
                model + col("n_tokens") * math.log10(vocab.floor / max(vocab.total, 1))
            ).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    is_training: Column,
    steps: int = 4,
    weight_rows: int = 2**17,
    head_tokens: int = 2**18,
) -> LanguageModel:
    """Train on the rows of ``docs`` that match ``is_training``, in one epoch of ``steps`` mini-batches.

    Text is tokenized into words, with A to Z lower-cased, plus one end token. Without training rows, all tokens are
    unknown and have the same low probability. The ``head_tokens`` to broadcast are chosen by frequency across all of
    ``docs``, so that tokens frequent only outside the training set cannot cause data skew during scoring.
    """
    if weight_rows < PIECE_ROWS or weight_rows % PIECE_ROWS:
        raise ValueError(f"the weight table needs a multiple of {PIECE_ROWS} rows")
    texts = select_ids_and_texts(
        docs, coalesce(is_training, lit(False)).alias("is_training")
    )
    token_stats = texts.mapInArrow(
        _count_tokens, "token long, seen long, count long"
    ).groupBy("token")
    token_stats = materialize(
        token_stats.agg(F.sum("seen").alias("seen"), F.sum("count").alias("count"))
    )
    counts = token_stats.where(col("count") > 0).drop("seen")
    vocabulary = _build_vocabulary(
        counts, select_most_frequent(token_stats, "seen", head_tokens)
    )
    optimiser = Optimiser(_compute_outcome_prior(counts, vocabulary), weight_rows)

    sc = docs.sparkSession.sparkContext
    vocabulary_broadcast = sc.broadcast(vocabulary)
    max_tasks = GRADIENT_TASKS_PER_CORE * sc.defaultParallelism
    num_tasks = min(vocabulary.total // (steps * TOKENS_PER_GRADIENT) + 1, max_tasks)
    for step in range(steps):
        batch = texts.where(
            col("is_training") & (pmod(xxhash64("doc_id"), steps) == step)
        ).coalesce(num_tasks)
        model_broadcast = sc.broadcast(optimiser.model)
        optimiser.step(
            *_aggregate_gradient(batch, vocabulary_broadcast, model_broadcast)
        )
        model_broadcast.destroy()
    return LanguageModel(vocabulary, counts, optimiser.model)


def _tokenize(texts: pa.Array) -> WordHashes:
    words = split_words(texts)
    return WordHashes(
        np.insert(words.hashes, words.offsets[1:], END_TOKEN),
        lengths_to_offsets(words.counts + 1),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, COUNTING_BYTES):
        is_training = batch["is_training"].to_numpy(zero_copy_only=False)
        for training_flag in np.unique(is_training):
            tokens = [
                _tokenize(chunk["text"]).hashes
                for chunk in slice_text_batches(
                    [batch.filter(is_training == training_flag)]
                )
            ]
            distinct, occurrences = np.unique(
                np.concatenate(tokens).view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {
                    "token": distinct,
                    "seen": occurrences,
                    "count": occurrences * training_flag,
                }
            )


def _build_vocabulary(counts: DataFrame, head: pa.Table) -> Vocabulary:
    count = col("count")
    aggregates = (
        zeroifnull(F.sum(count)),
        F.count("*"),
        count_if(count == 1),
        count_if(count == 2),
    )
    total, distinct, singletons, doubletons = counts.agg(*aggregates).first()
    discount = (singletons + 1) / (singletons + 2 * doubletons + 2)
    unseen = singletons**2 / (2 * doubletons + 2) + NUM_OUTCOMES
    floor = discount * distinct / (distinct + unseen) if total else 1 / unseen
    head = head.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = pd.Index(head["token"].to_numpy().view(np.uint64))
    return Vocabulary(
        total, distinct, discount, floor, tokens, head["count"].to_numpy()
    )


def _compute_outcome_prior(counts: DataFrame, words: Vocabulary) -> np.ndarray:
    """Return each outcome's fraction of the discounted counts, spreading unseen tokens evenly over shared outcomes."""
    num_dedicated = int(words.own_outcomes)
    adjustment = words.floor - words.discount
    mass = np.zeros(NUM_OUTCOMES)
    mass[:num_dedicated] = words.head_counts[:num_dedicated] + adjustment
    shared_tokens = counts.where(
        ~col("token").isin(
            words.head[:num_dedicated].to_numpy().view(np.int64).tolist()
        )
    )
    outcome_totals = shared_tokens.groupBy(
        pmod("token", NUM_OUTCOMES - num_dedicated)
    ).agg(F.sum("count"), F.count("*"))
    for outcome, total, distinct in outcome_totals.collect():
        mass[num_dedicated + outcome] = total + distinct * adjustment
    mass[num_dedicated:] += (max(words.total, 1) - mass.sum()) / (
        NUM_OUTCOMES - num_dedicated
    )
    return mass / mass.sum()


def _aggregate_gradient(
    texts: DataFrame, vocabulary: Broadcast, model: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and per-row visit counts over ``texts``. Executors sum the partial gradients by chunk."""
    schema = "piece long, gradient binary, visits binary"
    partials = texts.select("text").mapInArrow(
        partial(_compute_partial_gradients, vocabulary, model), schema
    )
    sums = map_rows(
        partials.repartition("piece").sortWithinPartitions("piece"),
        _sum_partial_gradients,
        schema,
    )
    gradient = np.zeros(model.value.weights.shape, np.float32)
    visits = np.zeros(len(model.value.weights), np.int64)
    for chunk_id, chunk_gradient, chunk_visits in sums.collect():
        gradient.reshape(-1, PIECE_ROWS * WIDTH)[chunk_id] = np.frombuffer(
            chunk_gradient, np.float32
        )
        visits.reshape(-1, PIECE_ROWS)[chunk_id] = np.frombuffer(chunk_visits, np.int64)
    return gradient, visits


def _compute_partial_gradients(
    vocabulary: Broadcast, model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gradient = np.zeros(model.value.weights.shape, np.float32)
    visits = np.zeros(len(model.value.weights), np.int64)
    for batch in slice_text_batches(batches):
        tokens = _tokenize(batch["text"]).hashes
        outcomes = vocabulary.value.outcomes(
            tokens, vocabulary.value.head.get_indexer(tokens)
        )
        model.value.add_gradient(tokens, outcomes, gradient, visits)
    # The mean gradient per visit is in [-1, 1], so half precision is sufficient.
    means = (gradient / np.maximum(visits, 1, dtype=np.float32)[:, None]).astype(
        np.float16
    )
    num_chunks = len(visits) // PIECE_ROWS
    chunks = [
        pa.array(map(bytes, table.reshape(num_chunks, -1))) for table in (means, visits)
    ]
    yield pa.record_batch(
        [np.arange(num_chunks), *chunks], names=["piece", "gradient", "visits"]
    )


def _sum_partial_gradients(rows: Iterator[tuple]) -> Iterator[tuple]:
    for chunk_id, partials in groupby(rows, key=lambda row: row[0]):
        gradient = np.zeros((PIECE_ROWS, WIDTH))
        visits = np.zeros(PIECE_ROWS, np.int64)
        for _, means, counts in partials:
            counts = np.frombuffer(counts, np.int64)
            gradient += (
                np.frombuffer(means, np.float16).reshape(gradient.shape)
                * counts[:, None]
            )
            visits += counts
        yield chunk_id, gradient.astype(np.float32).tobytes(), visits.tobytes()


def _score_head_tokens(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's history and head-token adjustments to the unknown-token score, and its rare tokens."""
    vocab, maxent = shared.value
    for batch in slice_text_batches(batches):
        tokens = _tokenize(batch["text"])
        ranks = vocab.head.get_indexer(tokens.hashes)
        counts = np.zeros(len(ranks), np.int64)
        counts[ranks >= 0] = vocab.head_counts[ranks[ranks >= 0]]
        history_scores = maxent.log_ratios(
            tokens.hashes, vocab.outcomes(tokens.hashes, ranks)
        ) / math.log(10)
        per_token = {
            "known": np.sign(counts),
            "base": np.log10(1 + counts / BASE_SMOOTHING),
            "model": np.log10(1 + np.maximum(counts - vocab.discount, 0) / vocab.floor)
            + history_scores,
        }
        sums = {
            name: np.add.reduceat(values, tokens.offsets[:-1])
            for name, values in per_token.items()
        }
        rare_tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(ranks < 0)[tokens.offsets],
            tokens.hashes[ranks < 0].view(np.int64),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.counts,
                **sums,
                "rare": rare_tokens,
            }
        )
