"""Collect a bounded number of top rows from a frequency table to the driver for broadcasting."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count


def select_most_frequent(counts: DataFrame, count_col: str, limit: int) -> pa.Table:
    """Return up to ``limit`` rows with the highest ``count_col``. Tied rows that straddle the limit are all excluded.

    The cutoff comes from a histogram of the counts, which has fewer than sqrt(2 * their sum) rows. A top-k sort would
    instead send ``limit`` rows from every partition to a single node.
    """
    histogram = sorted(
        counts.groupBy(count_col).agg(count("*")).collect(), reverse=True
    )
    cumulative_rows = accumulate(n_rows for _, n_rows in histogram)
    cutoff = next(
        (
            value
            for (value, _), n_rows in zip(histogram, cumulative_rows)
            if n_rows > limit
        ),
        None,
    )
    return (
        counts if cutoff is None else counts.filter(col(count_col) > cutoff)
    ).toArrow()
