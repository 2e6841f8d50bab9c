"""Verify most of a large group of near-duplicates at once, avoiding pairwise comparisons.

For a set missing r shingles of a centroid C and containing a others, define its deviation at threshold t as r + t * a.
Two sets have an intersection of at least |C| - r - r' and a union of at most |C| + a + a', so they are linked if their
deviations sum to at most (1 - t) * |C|. Sets within half of that bound form the centroid's core and are all linked.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct

from skyledger.llm.shingles import set_digest, build_shingle_sets
from skyledger.operators.joins import lookup_join
from skyledger.operators.sizes import materialize_with_size
from skyledger.sources.scratch import materialize


def find_consensus_shingles(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in more than half of ``shingle_sets``, in ascending order."""
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return shingles[2 * counts > len(shingle_sets)]


def is_in_core(shingles: np.ndarray, centroid: np.ndarray, threshold: Fraction) -> bool:
    intersection_size = len(np.intersect1d(shingles, centroid, assume_unique=True))
    deviation = (
        len(centroid)
        - intersection_size
        + threshold * (len(shingles) - intersection_size)
    )
    return 2 * deviation <= (1 - threshold) * len(centroid)


def compute_core_links(
    members_df: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return each ``node`` in a core with its ``root`` (the core's minimum node) and its count of in-core ``links``.

    ``members_df`` holds neighbourhood members, each assigned to one ``block`` of its neighbourhood's ``blocks``. The
    centroid is the first block's consensus. A poor centroid only shrinks the core, and a node joins at most one core.
    """

    def get_shingle_sets(members: pa.Table) -> list[np.ndarray]:
        return build_shingle_sets(members["text"].combine_chunks(), shingle_size)

    def compute_centroid(members: pa.Table) -> pa.Table:
        centroid = pa.array(
            [find_consensus_shingles(get_shingle_sets(members)).tobytes()]
        )
        return (
            members.select(["anchor", "blocks"])
            .slice(0, 1)
            .append_column("centre", centroid)
        )

    def find_core(members: pa.Table, centroids: pa.Table) -> pa.Table:
        centroid = np.frombuffer(centroids["centre"][0].as_py(), np.uint64)
        # A duplicate ID appears with all of its texts; only the one matching the digest represents the node.
        core_mask = [
            set_digest(shingles) == digest and is_in_core(shingles, centroid, threshold)
            for shingles, digest in zip(
                get_shingle_sets(members), members["digest"].to_pylist()
            )
        ]
        core = members.select(["node", "copies", "blocks"]).filter(
            pa.array(core_mask, pa.bool_())
        )
        return core.append_column("core", pa.repeat(set_digest(centroid), len(core)))

    first_blocks = (
        members_df.filter(col("block") == 0)
        .select("anchor", "blocks", "text")
        .groupBy("anchor")
    )
    centroids = first_blocks.applyInArrow(
        compute_centroid, "anchor long, blocks long, centre binary"
    )
    block_ids = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    replicated_centroids = (
        materialize(centroids)
        .select("anchor", block_ids, "centre")
        .groupBy("anchor", "block")
    )
    blocks = members_df.select(
        "anchor", "block", "blocks", "node", "copies", "digest", "text"
    ).groupBy("anchor", "block")
    candidates = blocks.cogroup(replicated_centroids).applyInArrow(
        find_core, "node long, copies long, blocks long, core binary"
    )

    cores = materialize(
        candidates.groupBy("node", "copies").agg(
            F.max(struct("blocks", "core"))["core"].alias("core")
        )
    )
    core_stats = cores.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("documents")
    )
    link_count = (col("documents") - col("copies")).alias("links")
    return materialize(
        lookup_join(cores, materialize_with_size(core_stats), ["core"]).select(
            "node", "root", link_count
        )
    )
