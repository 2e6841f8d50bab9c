"""Queries that run each operator with production settings on a folder of ``documents``, ``pages``, ``labels`` and
``benchmark`` tables. Each returns a report with one row per document or page, with checksums in place of large outputs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length

from skyledger.llm.byte_network import ByteNetwork
from skyledger.llm.decontamination import flag_contaminated, split_items
from skyledger.llm.exact_dedup import find_exact_duplicates
from skyledger.llm.jaccard_join import SimilarityConfig, cluster_similar_documents
from skyledger.llm.language_model import fit_language_model
from skyledger.llm.mixing import plan_mixture
from skyledger.llm.page_differencing import extract_main_text
from skyledger.llm.quality import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    with_quality_score,
)
from skyledger.llm.sharding import plan_shards
from skyledger.llm.token_store import TokenStore, write_token_store
from skyledger.sources.scratch import create_scratch_folder

NUM_SHARDS = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
# Data mixture: weights cycled over the sources, target size relative to the corpus, and maximum epochs per source.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
# One in N documents is held out from training.
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` is a multiple of ``num_folds``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ByteNetwork:
    """Train the quality classifier on the labels that are not held out."""
    return fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out(QUALITY_FOLDS))
    )


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text from each page, removing site boilerplate."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    char_count = length("text").cast("long").alias("n_chars")
    return pages.select(
        "page_id",
        "url",
        "text",
        char_count,
        "neighbour_id",
        "n_lines",
        "n_shared_lines",
    )


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets the quality threshold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = with_quality_score(docs, train_quality_classifier(spark, docs, folder))
    return scored.select(
        "doc_id", is_held_out(QUALITY_FOLDS).alias("held_out"), "score", predicted
    )


def compute_shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so adding shards may move any document."""
    plan = plan_shards(read_table(spark, folder, "documents"), NUM_SHARDS)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return plan.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document kept by exact deduplication."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def stored_token_ids(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read each back through the index and summarise its token ids."""
    path = create_scratch_folder(spark)
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    written_store = write_token_store(
        read_table(spark, folder, "documents"), path, tokenizer_path, EOS_TOKEN_ID
    )
    store = TokenStore.open(written_store.path)
    token_count = (octet_length("ids") / 4).cast("long").alias("n_tokens")
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", token_count, crc32("ids").alias("ids_crc32")
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain text from a benchmark item."""
    items = split_items(read_table(spark, folder, "benchmark"))
    return flag_contaminated(read_table(spark, folder, "documents"), items)


def similarity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and degree, linking pairs with 3-word shingle Jaccard >= 0.9."""
    clusters = cluster_similar_documents(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the data mixture."""
    mixture = plan_mixture(
        read_table(spark, folder, "documents"), SOURCE_WEIGHTS, [MIX_BUDGET], MAX_EPOCHS
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixture.decisions(MIX_BUDGET).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a model trained on the corpus and under a unigram baseline."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = fit_language_model(docs, ~held_out)
    train_tokens = lit(model.vocabulary.total).cast("long").alias("train_tokens")
    columns = [
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    ]
    return model.score(docs).select(*columns)
