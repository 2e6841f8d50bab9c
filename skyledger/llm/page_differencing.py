"""Main-text extraction by diffing each page against the page with the nearest URL on the same host.

Adjacent pages in a site's URL tree share a template, so their common subsequence of lines is treated as boilerplate.
Pages are parsed map-side, and their lines are shuffled once, into URL order.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    spark_partition_id,
    substring,
)

from skyledger.llm.batches import map_rows, text_or_empty
from skyledger.llm.markup import ARTICLE, FURNITURE, text_lines
from skyledger.session import SHUFFLE_PARTITIONS

# A neighbour containing more than this fraction of a page's candidate content is the same article under another URL.
DUPLICATE_OVERLAP_THRESHOLD = 0.9
# Range partition boundaries are truncated to this many bytes. Within a partition, pages are sorted by the full key.
BOUNDARY_BYTES = 512

_URL_PATTERN = r"(?s)^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)([^#]*)"
_PARSED_SCHEMA = (
    "range int, key binary, page_id long, url string, lines array<string>, zones binary"
)
_RESULT_SCHEMA = "page_id long, url string, text string, neighbour_id long, n_lines long, n_shared_lines long"


class _Page(NamedTuple):
    range: int
    key: bytes
    page_id: int | None
    url: str | None
    lines: list[str]
    zones: bytes

    @property
    def host(self) -> bytes:
        return self.key.partition(b"\0")[0]


class _DuplicateRun(NamedTuple):
    """Consecutive pages on one host, ignoring empty pages, where each is a near-duplicate of the previous one."""

    first: _Page
    last: _Page
    # The run's pages in the current partition. Empty for runs broadcast from other partitions.
    members: list[_Page]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of each page (``page_id``, ``url``, ``html``), one block per line.

    Each page is paired with the previous or next page in its host's path order, whichever shares the longer prefix, and
    their lines are aligned by longest common subsequence. Aligned lines are removed, except paragraphs and headings
    inside an explicit <article> or <main>, since two articles may quote the same sentence. Diffing misses menus,
    adverts and comments that vary between pages, so these are removed based on their markup.

    Returns a row per input row: ``page_id``, ``url``, ``text``, ``neighbour_id``, ``n_lines`` and ``n_shared_lines``.
    Null html produces empty text. The neighbour search skips any number of empty pages and duplicates, such as repeated
    rows, and a run of duplicates is paired as a single page with the nearest distinct page on either side. A page with
    no host or no usable neighbour has a null ``neighbour_id`` and is cleaned based on its markup alone.
    """
    page_id = col("page_id").cast("long")
    url = col("url").cast("string")
    keyed = pages.select(
        _url_sort_key(url, page_id).alias("key"),
        page_id,
        url,
        text_or_empty("html").alias("text"),
    )
    # Keys are much smaller than their pages, so Spark must not choose the partition count from the size of the keys.
    num_partitions = int(pages.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    key_prefixes = keyed.select(substring("key", 1, BOUNDARY_BYTES).alias("key"))
    partitioned = key_prefixes.repartitionByRange(num_partitions, "key").withColumn(
        "range", spark_partition_id()
    )
    lower_bounds = sorted(
        bytes(min_key)
        for _, min_key in partitioned.groupBy("range").agg(F.min("key")).collect()
    )
    sc = pages.sparkSession.sparkContext
    bounds_broadcast = sc.broadcast(lower_bounds)

    parsed = map_rows(
        keyed,
        lambda rows: (_parse_page(bounds_broadcast.value, *row) for row in rows),
        _PARSED_SCHEMA,
    )
    # Unlike a DataFrame, an RDD reuses its shuffle files across actions, so pages are parsed only once.
    sorted_pages = (
        parsed.repartitionById(max(len(lower_bounds), 1), "range")
        .sortWithinPartitions("key", "lines", "zones")
        .rdd
    )
    adjacent_runs = sc.broadcast(
        _find_adjacent_runs(
            sorted_pages.mapPartitions(
                lambda rows: [_get_boundary_runs(_to_singleton_runs(rows))]
            ).collect()
        )
    )

    def pair_partition(partition_id: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        before, after = adjacent_runs.value[partition_id]
        return _pair_pages(chain(before, _to_singleton_runs(rows), after))

    paired = sorted_pages.mapPartitionsWithIndex(pair_partition)
    result = paired.filter(lambda pair: not isinstance(pair[1], _DuplicateRun)).map(
        lambda pair: _extract_page_text(*pair)
    )
    unpaired = paired.filter(lambda pair: isinstance(pair[1], _DuplicateRun))
    if hosts := unpaired.map(lambda pair: {pair[0].host}).fold(set(), set.__ior__):
        result += _pair_across_ranges(
            unpaired, sorted_pages.map(_Page._make), hosts, lower_bounds
        ).map(lambda pair: _extract_page_text(*pair))
    return pages.sparkSession.createDataFrame(
        result, _RESULT_SCHEMA, verifySchema=False
    )


def longest_common_subsequence(
    lines: Sequence[str], other_lines: Sequence[str]
) -> list[int]:
    """Return the positions in ``lines`` of an LCS with ``other_lines``, using Hirschberg's linear-space algorithm."""
    codes = {line: code for code, line in enumerate(set(lines) & set(other_lines))}
    positions = [position for position, line in enumerate(lines) if line in codes]
    left, right = (
        np.array([codes[line] for line in side if line in codes])
        for side in (lines, other_lines)
    )
    return [positions[index] for index in _align(left, right, 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    min_length = min(len(left), len(right))
    prefix_length = next(
        iter(np.flatnonzero(left[:min_length] != right[:min_length]).tolist()),
        min_length,
    )
    yield from range(offset, offset + prefix_length)
    left = left[prefix_length:]
    right = right[prefix_length:]
    offset = offset + prefix_length
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        split = np.argmax(
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for code in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == code))
        )
    return lengths


def _url_sort_key(url: Column, page_id: Column) -> Column:
    """Build a binary key that sorts by host, path and query. Numbers are zero-padded so that /9 sorts next to /10."""
    url_or_empty = coalesce(url, lit(""))
    host, path, query = (
        regexp_extract(url_or_empty, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    padded_path = regexp_replace(
        regexp_replace(path, r"\d+", "0" * 12 + "$0"), r"0*(\d{12,})", "$1"
    )
    return concat_ws(
        "\0", lower(host), padded_path, query, page_id.cast("string")
    ).cast("binary")


def _find_range_index(lower_bounds: Sequence[bytes], key: bytes) -> int:
    return max(bisect_right(lower_bounds, key) - 1, 0)


def _parse_page(
    lower_bounds: Sequence[bytes],
    key: bytes,
    page_id: int | None,
    url: str | None,
    markup: str,
) -> _Page:
    lines = text_lines(markup)
    texts = [line.text for line in lines]
    zones = bytes(line.zone for line in lines)
    return _Page(_find_range_index(lower_bounds, key), key, page_id, url, texts, zones)


def _is_duplicated_by(page: _Page, other: _Page) -> bool:
    content_sizes = [
        len(line) * (zone != FURNITURE) for line, zone in zip(page.lines, page.zones)
    ]
    threshold = DUPLICATE_OVERLAP_THRESHOLD * sum(content_sizes)
    other_lines = set(other.lines)
    # Fast path: most pages have too few lines in common to need alignment.
    if (
        sum(
            size for size, line in zip(content_sizes, page.lines) if line in other_lines
        )
        <= threshold
    ):
        return False
    return (
        sum(
            content_sizes[position]
            for position in longest_common_subsequence(page.lines, other.lines)
        )
        > threshold
    )


def _to_singleton_runs(rows: Iterable[tuple]) -> Iterator[_DuplicateRun]:
    return (_DuplicateRun(page, page, [page]) for page in map(_Page._make, rows))


def _merge_runs_with_neighbours(
    segments: Iterable[_DuplicateRun],
) -> Iterator[tuple[_DuplicateRun, _Page | None, _Page | None]]:
    """Merge ``segments`` into complete runs, yielding each with the previous and next non-empty pages."""
    before, run, empty_runs = None, None, []
    for segment in chain(segments, [None]):
        last, after = run and run.last, segment and segment.first
        if after and not after.lines:
            empty_runs.append(segment)
            continue
        yield from ((empty_run, last, after) for empty_run in empty_runs)
        empty_runs.clear()
        is_same_host = last and after and last.host and last.host == after.host
        if (
            is_same_host
            and _is_duplicated_by(last, after)
            and _is_duplicated_by(after, last)
        ):
            run.members.extend(segment.members)
            run = run._replace(last=segment.last)
            continue
        if run:
            yield run, before, after
        before = last
        run = segment and segment._replace(members=list(segment.members))


def _summarise_runs(segments: Iterable[_DuplicateRun]) -> Iterator[_DuplicateRun]:
    return (
        run._replace(members=[])
        for run, _, _ in _merge_runs_with_neighbours(segments)
        if run.first.lines
    )


def _get_boundary_runs(
    segments: Iterable[_DuplicateRun],
) -> tuple[list[_DuplicateRun], list[_DuplicateRun]]:
    """Return the first two and last two runs.

    Two are needed because the outer run may continue into another partition and have the inner run as its neighbour.
    """
    head, tail = [], []
    for run in _summarise_runs(segments):
        head, tail = [*head, run][:2], [*tail, run][-2:]
    return head, tail


def _find_adjacent_runs(
    boundary_runs: Sequence[tuple[list[_DuplicateRun], list[_DuplicateRun]]],
) -> list[tuple[list[_DuplicateRun], list[_DuplicateRun]]]:
    """Return the two runs before and the two after each partition, looking across any number of partitions."""
    before = accumulate(
        (tail for _, tail in boundary_runs),
        lambda acc, tail: _get_boundary_runs(acc + tail)[1],
        initial=[],
    )
    after = accumulate(
        (head for head, _ in boundary_runs[::-1]),
        lambda acc, head: _get_boundary_runs(head + acc)[0],
        initial=[],
    )
    return list(zip(before, list(after)[-2::-1]))


def _url_distance(run: _DuplicateRun, other: _Page) -> tuple[int, bool]:
    """Return a sort key that ranks the longest URL prefix shared with ``run`` first. Ties favour the preceding page."""
    is_after = other.key > run.first.key
    return (
        -len(commonprefix([(run.last if is_after else run.first).key, other.key])),
        is_after,
    )


def _pair_pages(
    segments: Iterable[_DuplicateRun],
) -> Iterator[tuple[_Page, _Page | _DuplicateRun | None]]:
    """Yield each page with its neighbour, if any, or with its own run if every adjacent candidate duplicates it."""
    for run, *adjacent_pages in _merge_runs_with_neighbours(segments):
        candidates = [
            other
            for other in adjacent_pages
            if other and other.host and other.host == run.first.host
        ]
        candidates.sort(key=lambda other: _url_distance(run, other))
        unresolved_run = run._replace(members=[]) if candidates else None
        for page in run.members:
            yield page, next(
                (other for other in candidates if not _is_duplicated_by(page, other)),
                unresolved_run,
            )


def _pair_across_ranges(
    unpaired: RDD, pages: RDD, hosts: set[bytes], lower_bounds: Sequence[bytes]
) -> RDD:
    """Pair each ``unpaired`` page with the nearest distinct page, if any, across all partitions covering its host."""

    def replicate_to_partitions(request: tuple) -> Iterator[tuple]:
        (page, _), _ = request
        first, last = (
            _find_range_index(lower_bounds, page.host + suffix)
            for suffix in (b"\0", b"\1")
        )
        return (
            ((page.host, partition_id), request)
            for partition_id in range(first, last + 1)
        )

    def find_local_matches(group: tuple) -> Iterator[tuple]:
        requests = group[0]
        sorted_pages = sorted(group[1], key=_page_sort_key)
        for (page, run), request_id in requests:
            yield request_id, (
                page,
                run,
                _find_nearest_distinct_page(page, run, sorted_pages),
            )

    def select_nearest_match(left: tuple, right: tuple) -> tuple:
        page, run, neighbour = left
        return (
            page,
            run,
            _find_nearest_distinct_page(
                page,
                run,
                sorted(filter(None, [neighbour, right[2]]), key=_page_sort_key),
            ),
        )

    candidates = pages.filter(lambda page: page.host in hosts).keyBy(
        lambda page: (page.host, page.range)
    )
    matches = (
        unpaired.zipWithUniqueId()
        .flatMap(replicate_to_partitions)
        .cogroup(candidates, len(lower_bounds))
        .values()
        .flatMap(find_local_matches)
    )
    return (
        matches.reduceByKey(select_nearest_match, len(lower_bounds))
        .values()
        .map(lambda match: (match[0], match[2]))
    )


def _page_sort_key(page: _Page) -> tuple:
    return page.key, page.lines, page.zones


def _find_nearest_distinct_page(
    page: _Page, run: _DuplicateRun, candidates: Sequence[_Page]
) -> _Page | None:
    """Return the nearest non-empty, non-duplicate candidate outside ``run``. ``candidates`` must be sorted."""
    before = reversed(
        range(bisect_left(candidates, _page_sort_key(run.first), key=_page_sort_key))
    )
    after = range(
        bisect_right(candidates, _page_sort_key(run.last), key=_page_sort_key),
        len(candidates),
    )
    nearest = [
        next(
            (
                candidates[i]
                for i in indices
                if candidates[i].lines and not _is_duplicated_by(page, candidates[i])
            ),
            None,
        )
        for indices in (before, after)
    ]
    return min(
        filter(None, nearest), key=lambda other: _url_distance(run, other), default=None
    )


def _extract_page_text(page: _Page, neighbour: _Page | None) -> tuple:
    shared_positions = (
        set(longest_common_subsequence(page.lines, neighbour.lines))
        if neighbour
        else set()
    )
    content_lines = [
        line
        for position, (line, zone) in enumerate(zip(page.lines, page.zones))
        if zone == ARTICLE or (position not in shared_positions and zone != FURNITURE)
    ]
    return (
        page.page_id,
        page.url,
        "\n".join(content_lines),
        neighbour and neighbour.page_id,
        len(page.lines),
        len(shared_positions),
    )
