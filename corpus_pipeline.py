"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix sources, and shard.

Each stage takes the session, the previous stage's output, and the directory containing the ``labels`` and ``benchmark``
tables. All but the last return input rows unmodified, regardless of schema. Handling of nulls, empty texts and
duplicate rows is documented on the operator that each stage calls; empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.decontamination import drop_contaminated, split_items
from skyledger.llm.jaccard_join import drop_near_duplicates
from skyledger.llm.mixing import plan_mixture
from skyledger.llm.quality import filter_by_quality_score
from skyledger.llm.queries import (
    MAX_EPOCHS,
    MIX_BUDGET,
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    train_quality_classifier,
    read_table,
)
from skyledger.llm.sharding import shard_documents, write_shards
from skyledger.session import build_session, tune_shuffle_partitions
from skyledger.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the byte-level classifier rejects."""
    return filter_by_quality_score(docs, train_quality_classifier(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, Jaccard similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain text from a benchmark item."""
    return drop_contaminated(docs, split_items(read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target weight."""
    return plan_mixture(docs, SOURCE_WEIGHTS, [MIX_BUDGET], MAX_EPOCHS).take(
        docs, MIX_BUDGET
    )


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``, keeping copies of the same document together."""
    return shard_documents(docs, NUM_SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    spark = SparkSession.getActiveSession() or build_session()
    tune_shuffle_partitions(spark, [f"{args.data}/documents.parquet"])
    write_shards(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
