"""Byte-level text quality classifier that is language-agnostic and needs no tokenizer or vocabulary."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from skyledger.llm.batches import (
    select_ids_and_texts,
    text_or_empty,
    slice_text_batches,
)
from skyledger.llm.byte_network import ByteNetwork, fit_network
from skyledger.sources.scratch import materialize
from skyledger.sources.shipping import ship_library

QUALITY_THRESHOLD = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8_000,
    sample_bytes: int = 32 * 2**20,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Fit a ``ByteNetwork`` to ``labels`` (``doc_id``, ``quality`` 0 or 1) using only the text of ``docs``.

    Trains on full texts, sampled by a hash of their id. The sample is capped at ``sample_rows`` rows and
    ``sample_bytes`` bytes, and excludes texts larger than a tenth of ``sample_bytes``. Null and unmatched labels are
    ignored, and duplicate labels are averaged. With no labels, the model scores every text 0.5.
    """
    mean_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = (
        matched_labels.withColumn("draw", xxhash64("doc_id", lit(seed)))
        .orderBy("draw")
        .limit(sample_rows)
    )
    eligible_docs = select_ids_and_texts(docs).filter(
        octet_length("text") <= sample_bytes / 10
    )
    labelled_docs = eligible_docs.join(broadcast(sampled_labels), "doc_id").groupBy(
        "draw", "label"
    )
    examples = materialize(labelled_docs.agg(F.min("text").alias("text")))
    sizes = sorted(
        examples.select("draw", octet_length("text").alias("bytes")).collect()
    )
    sample_keys = [
        row.draw
        for row, total in zip(sizes, accumulate(row.bytes for row in sizes))
        if total <= sample_bytes
    ]
    sample = (
        examples.filter(col("draw") <= max(sample_keys, default=None))
        .toArrow()
        .sort_by("draw")
    )
    return fit_network(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), steps, seed
    )


def with_quality_score(
    docs: DataFrame, model: ByteNetwork, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that each document's full text is of good quality.

    Null text is scored as an empty string. Does not shuffle.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score_texts(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_arrays:
            batches = slice_text_batches([pa.record_batch({"text": texts})])
            yield pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            broadcast_model.value.probabilities(batch["text"])
                            for batch in batches
                        ),
                    ]
                )
            )

    return docs.withColumn(output_col, score_texts(text_or_empty()))


def filter_by_quality_score(
    docs: DataFrame, model: ByteNetwork, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, with their columns unchanged."""
    scored = with_quality_score(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("score") >= threshold).select("row.*")
