"""An exact Jaccard self-join on word shingles, with prefix filtering under several global orderings (Rong et al., 2013).

1. Documents with equal shingle sets are collapsed into one node, so duplicates add no further work.
2. Prefix tokens of the first ordering are shuffled. Nodes that share a token and pass the size and positional filters
   form a neighbourhood. Only the texts of nodes with enough such tokens reach the next stage.
3. A neighbourhood is split into blocks of bounded size, and a task compares two blocks: a pair must share a prefix token
   under every ordering before its sets are intersected. Tasks emit only a spanning forest and link counts, not pairs.
4. In a multi-block neighbourhood, the largest group whose internal links are already resolved is not compared with
   itself, so the work for a large cluster of near-duplicates is linear in its size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.batches import (
    select_ids_and_texts,
    map_rows,
    text_or_empty,
    slice_text_batches,
)
from skyledger.llm.cores import compute_core_links
from skyledger.llm.frequent import select_most_frequent
from skyledger.llm.shingles import (
    FREQUENT,
    PrefixFilter,
    set_digest,
    build_shingle_sets,
)
from skyledger.operators.components import (
    connected_components,
    find_component_roots,
    relabel,
)
from skyledger.operators.joins import lookup_join
from skyledger.operators.sizes import materialize_with_size
from skyledger.session import SHUFFLE_PARTITIONS, run_concurrently
from skyledger.sources.scratch import materialize

# Shingles that recur within this many bytes of text count as frequent. This affects the orderings, never the result.
COUNTING_BYTES = 2**23
BLOCK_BYTES = 2**21
BLOCK_NODES = 512

_POSTING = (
    "doc_id long, token long, size long, largest_partner long, needed long, anchor long"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their sets of ``shingle_words``-word shingles reach this Jaccard ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3
    # Maximum number of frequent shingles to broadcast.
    frequent_shingles: int = 2**19

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1 and 0 < self.threshold <= 1 and self.orders >= 1
        ):
            raise ValueError(
                f"{self} needs a word, an order, and a threshold above 0 and at most 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(str(self.threshold))


class _Member(NamedTuple):
    tile: list[int]
    block: int
    node: int
    # Members of the same group are not compared with each other.
    group: int
    copies: int
    digest: bytes
    tokens: list[int]
    text: str


def cluster_similar_documents(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` counts the other rows that it
    is linked to, including its duplicates. A text without words has no shingles and no links. Rows with a null id also
    have no links. Rows that share an id are treated as separate documents.

    With ``count_links``, near-duplicates outside a large group's core must be compared with the whole group. Without
    it, a document needs no further comparison once it is connected.
    """
    texts = select_ids_and_texts(docs, _text_hash())
    texts_with_id = texts.filter(col("doc_id").isNotNull()).drop("text_hash")
    profiles, (shingles, anchors) = run_concurrently(
        docs.sparkSession,
        lambda: _build_shingle_profiles(texts, config),
        lambda: _find_frequent_shingles(texts_with_id, config),
    )
    broadcast = docs.sparkSession.sparkContext.broadcast
    prefix_filter = broadcast(
        PrefixFilter(config.exact_threshold, config.orders, shingles)
    )
    by_digest = profiles.filter(col("digest").isNotNull()).groupBy("digest")
    distinct_sets = by_digest.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    nodes = materialize(distinct_sets.withColumn("node", monotonically_increasing_id()))

    build_postings = partial(
        _build_postings, config.shingle_words, prefix_filter, broadcast(anchors)
    )
    postings = texts_with_id.mapInArrow(build_postings, _POSTING)
    members = _build_neighbourhoods(postings, nodes, texts_with_id)
    compare = partial(_compare_blocks, config.shingle_words, prefix_filter)
    if count_links:
        nodes = _with_components_and_link_counts(nodes, members, compare, config)
    else:
        nodes = _with_components(nodes, members, compare)

    nodes = materialize(nodes)
    components = nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("nodes")
    )
    labelled_nodes = lookup_join(
        nodes,
        materialize_with_size(components.filter(col("nodes") > 1)),
        ["component"],
        "left",
    )
    metric_cols = ["n_links"] if count_links else []
    duplicates = labelled_nodes.filter((col("nodes") > 1) | (col("copies") > 1))
    duplicates = duplicates.select(
        "digest", coalesce("component_id", "doc_id").alias("component_id"), *metric_cols
    )
    return lookup_join(
        profiles, materialize_with_size(duplicates), ["digest"], "left"
    ).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        *[zeroifnull(name).alias(name) for name in metric_cols],
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id from each cluster of near-duplicates, unchanged.

    Unlinked rows, such as those without words, are all kept. Rows with the same id and text are deduplicated, keeping
    the one that sorts first when its columns are serialised as JSON.
    """
    clusters = cluster_similar_documents(docs, config, count_links=False)
    key_cols = ["doc_id", "text_hash"]
    duplicate_keys = materialize(
        clusters.filter(col("doc_id") != col("component_id")).select(*key_cols)
    )
    rows = docs.select(
        col("doc_id").cast("long"), _text_hash(), struct("*").alias("row")
    )
    # The join and the window use the same keys, so the texts are shuffled only once.
    retained_rows = rows.join(duplicate_keys, key_cols, "left_anti")
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(to_json(col("row").dropFields("text")))
    )
    return (
        retained_rows.withColumn("repeat", row_number)
        .filter(col("repeat") == 1)
        .select("row.*")
    )


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def _build_shingle_profiles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count and shingle set ``digest``, which is null for rows that cannot be linked."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], config.shingle_words)
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(map(len, shingle_sets))
            )
            yield with_counts.append_column(
                "digest", pa.array(map(set_digest, shingle_sets))
            )

    profiles = texts.mapInArrow(
        profile_batches, "doc_id long, text_hash long, n_shingles long, digest binary"
    )
    can_link = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    return materialize(profiles.withColumn("digest", when(can_link, col("digest"))))


def _find_frequent_shingles(
    texts: DataFrame, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles by ascending document frequency, and the smallest ``doc_id`` seen for each."""

    def count_recurring_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, COUNTING_BYTES):
            shingle_sets = [
                s
                for chunk in slice_text_batches([batch])
                for s in build_shingle_sets(chunk["text"], config.shingle_words)
            ]
            shingles = np.concatenate(shingle_sets).view(np.int64)
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(s) for s in shingle_sets]
            )
            order = np.argsort(shingles)
            starts = np.flatnonzero(
                np.diff(shingles[order], prepend=~shingles[order[:1]])
            )
            counts = np.diff(starts, append=len(order))
            columns = {
                "shingle": shingles[order[starts]],
                "first": np.minimum.reduceat(doc_ids[order], starts),
            }
            yield pa.record_batch({**columns, "holders": counts}).filter(counts > 1)

    by_shingle = texts.mapInArrow(
        count_recurring_shingles, "shingle long, first long, holders long"
    ).groupBy("shingle")
    totals = materialize(
        by_shingle.agg(F.min("first").alias("first"), F.sum("holders").alias("holders"))
    )
    frequent = select_most_frequent(totals, "holders", config.frequent_shingles)
    frequent = frequent.sort_by(
        [(name, "ascending") for name in ("holders", "first", "shingle")]
    )
    return frequent["shingle"].to_numpy().view(np.uint64), frequent["first"].to_numpy()


def _build_postings(
    shingle_words: int,
    prefix_filter: Broadcast,
    anchors: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit a row per document and prefix token of the first ordering. Frequent tokens have a precomputed ``anchor``."""
    for batch in slice_text_batches(batches):
        row_indices, columns = prefix_filter.value.postings(
            build_shingle_sets(batch["text"], shingle_words)
        )
        rank = columns["token"] - FREQUENT
        anchor = pa.array(anchors.value).take(pa.array(rank, mask=rank < 0))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(row_indices), **columns, "anchor": anchor}
        )


def _build_neighbourhoods(
    postings: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return a row per node and neighbourhood it belongs to, with its text and the ``tokens`` that assigned it there.

    A neighbourhood is keyed by its ``anchor``, the smallest ``doc_id`` for a token. Near-duplicates share many tokens
    but have few anchors, so they co-occur in few neighbourhoods.
    """
    # Salt frequent tokens with doc_id to avoid skew. Their documents are all assumed to have a candidate match.
    token_window = Window.partitionBy("token", "alone")
    by_size = token_window.orderBy("size", "doc_id")
    preceding = by_size.rowsBetween(Window.unboundedPreceding, -1)
    size = col("size")
    max_match_size = col("largest_partner")
    can_match_smaller = (F.max(max_match_size).over(preceding) >= size) & (
        F.min(size).over(preceding) <= max_match_size
    )
    can_match_larger = lead(size).over(by_size) <= max_match_size
    salted = postings.withColumn(
        "alone", when(col("anchor").isNotNull(), col("doc_id"))
    )
    filtered = salted.withColumn("fits", can_match_smaller | can_match_larger).filter(
        col("fits") | col("alone").isNotNull()
    )
    with_token_counts = filtered.withColumn(
        "met", count("*").over(Window.partitionBy("doc_id"))
    )
    candidates = with_token_counts.filter(col("met") >= col("needed")).join(
        nodes, "doc_id", "left_semi"
    )

    # Recheck tokens among the candidates only, now that duplicates and incidental matches are filtered out.
    anchor = coalesce(
        "anchor",
        when(count("*").over(token_window) > 1, F.min("doc_id").over(token_window)),
    )
    anchored = candidates.withColumn("anchor", anchor).dropna(subset="anchor")
    grouped = (
        anchored.repartition("doc_id")
        .groupBy("doc_id", "anchor")
        .agg(collect_set("token").alias("tokens"))
    )
    members = materialize(grouped.join(nodes, "doc_id"))
    shared_anchors = materialize_with_size(
        members.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
    )
    with_texts = (
        lookup_join(members, shared_anchors, ["anchor"], "left_semi")
        .join(texts, "doc_id")
        .distinct()
    )
    weight = greatest(octet_length("text") / BLOCK_BYTES, lit(1 / BLOCK_NODES))
    return materialize(with_texts.withColumn("weight", least(weight, lit(1.0))))


def _with_components_and_link_counts(
    nodes: DataFrame,
    members: DataFrame,
    compare: Callable[[DataFrame], DataFrame],
    config: SimilarityConfig,
) -> DataFrame:
    """Add each node's ``component`` and ``n_links``. Links within a core are counted without enumerating the pairs."""
    cores = compute_core_links(
        _assign_blocks(members, "inner"), config.shingle_words, config.exact_threshold
    )
    roots = materialize_with_size(cores.select("node", col("root").alias("component")))
    links = cores.union(
        compare(
            _flag_probe_members(
                relabel(_with_singleton_groups(members), "group", roots)
            )
        )
    )
    with_counts = nodes.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    with_counts = with_counts.withColumns(
        {"n_links": zeroifnull("links") + col("copies") - 1, "component": col("node")}
    )
    return relabel(with_counts, "component", _label_components(links))


def _with_components(
    nodes: DataFrame, members: DataFrame, compare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add each node's ``component`` without comparing nodes that are already known to be connected.

    The first pass probes each neighbourhood with one of its blocks, which resolves small ones and connects most of a
    large near-duplicate cluster. The second probes only with remaining nodes outside its largest component.
    """
    members = _assign_blocks(_with_singleton_groups(members), "left").withColumn(
        "is_probe", col("block") == 0
    )
    labels = _label_components(compare(members))
    nodes = relabel(nodes.withColumn("component", col("node")), "component", labels)
    remaining = members.filter(~col("is_probe"))
    if remaining.isEmpty():
        return nodes

    links = compare(
        _flag_probe_members(materialize(relabel(remaining, "group", labels)))
    )
    return relabel(
        nodes,
        "component",
        _label_components(relabel(relabel(links, "node", labels), "root", labels)),
    )


def _with_singleton_groups(members: DataFrame) -> DataFrame:
    return members.withColumn("group", col("node"))


def _assign_blocks(members: DataFrame, how: str) -> DataFrame:
    """Add each member's ``block``. An inner join keeps only the neighbourhoods that span multiple ``blocks``."""
    multi_block = (
        members.groupBy("anchor")
        .agg(_block_count(lit(True)).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    block = pmod(xxhash64("node"), coalesce("blocks", lit(1)))
    return lookup_join(
        members, materialize_with_size(multi_block), ["anchor"], how
    ).withColumn("block", block)


def _flag_probe_members(members: DataFrame) -> DataFrame:
    """Set ``is_probe`` for all members, excluding a neighbourhood's largest ``group`` if it exceeds one block."""
    large_groups = (
        members.groupBy("anchor", "group")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") > 1)
    )
    largest = large_groups.groupBy("anchor").agg(
        F.max(struct("weight", "group"))["group"].alias("largest")
    )
    with_largest = lookup_join(
        members, materialize_with_size(largest), ["anchor"], "left"
    )
    return with_largest.withColumn("is_probe", ~col("group").eqNullSafe(col("largest")))


def _label_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.select(col("node").alias("a"), col("root").alias("b"))
    )


def _block_count(condition: Column) -> Column:
    return ceil(F.sum(when(condition, col("weight")).otherwise(0)))


def _compare_blocks(
    shingle_words: int, prefix_filter: Broadcast, members: DataFrame
) -> DataFrame:
    """Compare each ``is_probe`` member with all members of its neighbourhood, one tile (pair of blocks) at a time.

    Returns a row per tile and linked ``node``, with its component ``root`` and its number of ``links`` in that tile.
    """
    is_probe = col("is_probe")
    n_probe_blocks = col("probing")
    n_other_blocks = col("others")
    block_counts = members.groupBy("anchor").agg(
        _block_count(is_probe).alias("probing"), _block_count(~is_probe).alias("others")
    )
    non_default = materialize_with_size(
        block_counts.filter((n_probe_blocks != 1) | (n_other_blocks != 0))
    )
    with_counts = (
        lookup_join(members, non_default, ["anchor"], "left")
        .fillna({"probing": 1, "others": 0})
        .filter(n_probe_blocks > 0)
    )
    block = when(is_probe, pmod(F.hash("node"), n_probe_blocks)).otherwise(
        n_probe_blocks + pmod(F.hash("node"), n_other_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_probe, n_probe_blocks + n_other_blocks).otherwise(n_probe_blocks) - 1,
    )
    replicated = with_counts.withColumns(
        {"block": block, "partner": explode(partner_blocks)}
    )
    tile = array("anchor", least("block", "partner"), greatest("block", "partner"))
    tiles = replicated.withColumn("tile", tile).select(*_Member._fields)
    # Tiles are small but CPU-heavy, so set the partition count explicitly to stop AQE from coalescing by size.
    n_partitions = int(members.sparkSession.conf.get(SHUFFLE_PARTITIONS))

    def compare_tiles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile_members in groupby(
            map(_Member._make, rows), key=lambda member: member.tile
        ):
            yield from _compute_tile_links(
                shingle_words, prefix_filter.value, list(tile_members)
            )

    sorted_tiles = tiles.repartition(n_partitions, "tile").sortWithinPartitions(
        "tile", "node"
    )
    return materialize(
        map_rows(sorted_tiles, compare_tiles, "node long, root long, links long")
    )


def _compute_tile_links(
    shingle_words: int, prefix_filter: PrefixFilter, members: list[_Member]
) -> Iterator[tuple]:
    shingle_sets = build_shingle_sets(
        pa.array([member.text for member in members]), shingle_words
    )
    # A duplicate id joins to all of its texts, so keep one per node that matches the node's digest.
    index_by_node = {
        member.node: index
        for index, member in enumerate(members)
        if set_digest(shingle_sets[index]) == member.digest
    }
    members, shingle_sets = (
        [values[index] for index in index_by_node.values()]
        for values in (members, shingle_sets)
    )
    _, low_block, high_block = members[0].tile
    blocks, groups, copies = np.array(
        [(member.block, member.group, member.copies) for member in members]
    ).T
    pairs = np.array(
        np.triu_indices(len(members), 1)
        if low_block == high_block
        else np.nonzero(blocks[:, None] < blocks)
    )
    pairs = pairs[:, groups[pairs[0]] != groups[pairs[1]]]
    pairs = prefix_filter.linked_pairs(
        shingle_sets, pairs, np.concatenate([member.tokens for member in members])
    )
    link_counts = np.bincount(pairs.ravel(), copies[pairs[::-1].ravel()], len(members))
    roots = find_component_roots(len(members), pairs)
    for index in np.flatnonzero(link_counts):
        yield members[index].node, members[roots[index]].node, int(link_counts[index])
