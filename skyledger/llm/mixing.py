"""Weighted source mixing by hash-threshold sampling, without sorting the documents.

Each document gets a deterministic sample hash (``draw``) from its id and text. A source is repeated for as many full
epochs as its target allows, and documents that hash below a threshold get one extra copy. A larger budget only raises
thresholds, so mixtures are nested: the mixture for a small experiment is a subset of the one for the full run.

Per-source data stays in a DataFrame, so it scales to one source per crawled host. The documents are shuffled only if
that DataFrame is too large to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.batches import text_or_empty
from skyledger.llm.words import WORD_PATTERN
from skyledger.operators.joins import lookup_join
from skyledger.operators.sequences import with_running_total
from skyledger.operators.sizes import materialize_with_size
from skyledger.sources.scratch import materialize

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 10

Weights = Mapping[str | None, float] | Sequence[float]
_PLAN_COLUMNS = ("origin", "budget", "source_size", "target", "epochs")


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for one or more budgets.

    ``sizes`` has one row per document: ``doc_id``, ``size``, the sample hash ``draw`` and the source key ``origin``.
    ``plan`` has one row per ``origin`` and ``budget``: ``source_size``, ``target``, the number of full ``epochs`` and
    the hash ``threshold`` below which a document gets an extra copy.
    """

    sizes: DataFrame
    plan: DataFrame
    budgets: tuple[float, ...]

    def decisions(self, budget: float) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each document."""
        copy_counts = self._with_copies(self.sizes, budget)
        return copy_counts.select(
            "doc_id", "origin.source", "size", "source_size", "target", "copies"
        )

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return each row of ``docs`` unchanged, once per planned copy. ``docs`` must be the input to the plan."""
        keyed = docs.select(struct("*").alias("row"), _source_key(), _sample_hash())
        repeats = explode(array_repeat(lit(True), col("copies")))
        return self._with_copies(keyed, budget).select("row", repeats).select("row.*")

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"the mixture was planned for the budgets {self.budgets}, not for {budget}"
            )
        joined = _shuffle_hash_join(
            df, self.plan.filter(col("budget") == budget), "origin"
        )
        return joined.withColumn(
            "copies", col("epochs") + (col("draw") < col("threshold")).cast("int")
        )


def plan_mixture(
    docs: DataFrame, weights: Weights, budgets: Sequence[float], max_epochs: int = 2
) -> Mixture:
    """Plan a mixture of ``docs`` (``doc_id``, ``text``, ``source``) per budget, a multiple of the total word count.

    ``weights`` is either a mapping from source to weight, defaulting to zero, or a sequence cycled over the sources in
    code point order. Null is a separate source and sorts last. Targets come from ``compute_capped_targets``. A source's
    sampled word count is within half a document of its target; rows with the same id and text are included or excluded
    together. Null and empty texts have size 0 and are sampled at their source's rate.
    """
    numbers = [
        *budgets,
        max_epochs,
        *(weights.values() if isinstance(weights, Mapping) else weights),
    ]
    if not (len(budgets) and len(weights) and all(number >= 0 for number in numbers)):
        raise ValueError(
            "a mixture needs a budget and a weight, and no budget, weight or epoch count may be negative"
        )
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    sizes = materialize(
        docs.select(
            col("doc_id").cast("long"),
            _source_key(),
            word_count.alias("size"),
            _sample_hash(),
        )
    )
    source_sizes = materialize(
        sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    targets = compute_capped_targets(
        materialize(_with_weights(source_sizes, weights)), budgets, max_epochs
    )

    epochs = floor(col("target") / greatest("source_size", lit(1))).cast("int")
    quotas = targets.withColumns(
        {"epochs": epochs, "missing": col("target") - epochs * col("source_size")}
    )
    return Mixture(
        sizes,
        _with_thresholds(quotas.select(*_PLAN_COLUMNS, "missing"), sizes),
        tuple(budgets),
    )


def compute_capped_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Expand ``sources`` (``source_size``, ``weight``) to one row per ``budget``, with a ``target`` word count.

    The budget times the total word count is allocated by weight. Each source is capped at ``max_epochs``, and the
    excess is redistributed to the others.
    """
    (total_words,) = sources.agg(zeroifnull(F.sum("source_size"))).first()
    cap = max_epochs * col("source_size")
    plans = []
    for budget in {float(budget) for budget in budgets}:
        target = least(
            cap,
            col("weight") * _solve_words_per_weight(sources, budget * total_words, cap),
        )
        plans.append(struct(lit(budget).alias("budget"), target.alias("target")))
    return sources.select("*", inline(array(*plans)))


def _solve_words_per_weight(
    sources: DataFrame, word_budget: float, cap: Column
) -> float:
    """Increase the words allocated per unit of weight until no further source reaches its ``cap``."""
    weight, words_per_weight = col("weight"), 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        aggregates = zeroifnull(F.sum(when(is_capped, cap))), F.sum(
            when(~is_capped, weight)
        )
        capped_words, uncapped_weight = sources.agg(*aggregates).first()
        if (
            not uncapped_weight
            or (word_budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = (word_budget - capped_words) / uncapped_weight


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        ).select(_source_key(), "weight")
        return sources.join(weights_df, "origin", "left").fillna({"weight": 0.0})
    ranked, _ = with_running_total(sources, ["origin"], lit(1))
    index = ((col("running_total") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sources.columns,
        get(lit([float(weight) for weight in weights]), index).alias("weight"),
    )


def _source_key() -> Column:
    """Build a null-safe join key for the source that sorts nulls last."""
    return struct(
        isnull("source").alias("is_null"), col("source").cast("string").alias("source")
    ).alias("origin")


def _sample_hash() -> Column:
    return shiftrightunsigned(
        xxhash64(col("doc_id").cast("long"), text_or_empty()), 64 - SAMPLE_HASH_BITS
    ).alias("draw")


def _shuffle_hash_join(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str
) -> DataFrame:
    return lookup_join(
        df, materialize_with_size(lookup_df), join_keys, strategy="shuffle_hash"
    )


def _with_thresholds(quotas: DataFrame, sizes: DataFrame) -> DataFrame:
    """Find, for each quota, the hash ``threshold`` that samples closest to ``missing`` words from its source.

    Each pass builds a histogram of word counts by hash bucket, restricted to the bucket where the previous pass's
    cumulative sum reached the quota. A search ends when that bucket contains a single distinct hash.
    """
    pending = quotas.withColumn("bucket", lit(0).cast("long"))
    resolved = pending.filter(col("missing") <= 0).select(
        *_PLAN_COLUMNS, col("bucket").alias("threshold")
    )
    pending = pending.filter(col("missing") > 0)
    for shift in range(SAMPLE_HASH_BITS, 0, -BUCKET_BITS):
        boundaries = materialize(_find_boundary_buckets(pending, sizes, shift))
        has_single_hash = col("least_draw") == col("greatest_draw")
        threshold = col("least_draw") + (2 * col("missing") >= col("words")).cast(
            "long"
        )
        resolved = resolved.union(
            boundaries.filter(has_single_hash).select(*_PLAN_COLUMNS, threshold)
        )
        pending = boundaries.filter(~has_single_hash).select(pending.columns)
        if pending.isEmpty():
            break
    return resolved


def _find_boundary_buckets(
    pending: DataFrame, sizes: DataFrame, shift: int
) -> DataFrame:
    """Narrow each ``bucket`` (a hash prefix) to the sub-bucket where the cumulative word count reaches ``missing``."""
    bucketed = sizes.select(
        "origin", "size", "draw", shiftright("draw", shift).alias("bucket")
    )
    sub_bucket = shiftright("draw", shift - BUCKET_BITS).alias("bucket")
    histogram = (
        _shuffle_hash_join(bucketed, pending, "origin", "bucket")
        .groupBy(*_PLAN_COLUMNS, "missing", sub_bucket)
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("least_draw"),
            F.max("draw").alias("greatest_draw"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("origin", "budget").orderBy("bucket")
    ) - col("words")
    remaining = histogram.withColumn("missing", col("missing") - preceding_words)
    return remaining.filter((col("missing") > 0) & (col("missing") <= col("words")))
