"""An archive with one row per site and day, and its monthly summary, both updated incrementally from the feed.

The archive is partitioned by month and the much smaller summary by year, so a feed load reads and rewrites only
the affected partitions.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, year

from skyledger import schemas
from skyledger.climate.summaries import temp_aggregates
from skyledger.functions.dates import is_valid_month, month_label, utc_date
from skyledger.operators.dedupe import greatest_per_key
from skyledger.operators.joins import lookup_join
from skyledger.operators.partitions import repartition_if_large, is_large
from skyledger.operators.upsert import overwrite_by_key, get_affected_partitions, upsert
from skyledger.readings.validation import (
    DATE_PARTS,
    is_usable,
    get_rejected_observations,
    normalised_wban_number,
)
from skyledger.schemas import BIGINT, DOUBLE, INT, TIMESTAMP, build_schema
from skyledger.session import run_concurrently
from skyledger.sources.scratch import materialize
from skyledger.sources.table import Table

SITE_DAY_KEYS = ("station_number", "wban_number", *DATE_PARTS)
STATION_MONTH_KEYS = ("station_number", "year", "month")

# Each row stores its source message's id and timestamp, so a late-arriving older message cannot overwrite it.
ARCHIVE_SCHEMA = build_schema(
    station_number=BIGINT,
    wban_number=BIGINT,
    year=INT,
    month=INT,
    day=INT,
    mean_temp=DOUBLE,
    min_temperature=DOUBLE,
    max_temperature=DOUBLE,
    message_id=BIGINT,
    sent_at=TIMESTAMP,
)
SUMMARY_SCHEMA = build_schema(
    station_number=BIGINT,
    year=INT,
    month=INT,
    site_days=BIGINT,
    avg_temp=DOUBLE,
    min_temp=DOUBLE,
    max_temp=DOUBLE,
    refreshed_at=TIMESTAMP,
)


def _partition_period(label: Column) -> Column:
    """Return ``label`` as the partition value, or "undated" for invalid months to keep the partition count bounded."""
    return when(is_valid_month(), label).otherwise("undated")


def archive_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        ARCHIVE_SCHEMA,
        "period",
        _partition_period(month_label(col("year"), col("month"))),
    )


def summary_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        SUMMARY_SCHEMA,
        "period",
        _partition_period(col("year").cast("string")),
    )


def _to_site_days(observations: DataFrame) -> DataFrame:
    key_cols = {
        "wban_number": normalised_wban_number(),
        **{part: col(part).try_cast("int") for part in DATE_PARTS},
    }
    return observations.filter(is_usable()).withColumns(key_cols)


def write_archive(observations: DataFrame, path: str) -> Table:
    """Write a new archive from usable observations, keeping the row with the highest (mean, max, min) per site-day.

    Large inputs are range-partitioned by month and site, so one shuffle serves both deduplication and the write.
    """

    def deduplicate(site_days: DataFrame) -> DataFrame:
        return greatest_per_key(
            site_days,
            SITE_DAY_KEYS,
            ["mean_temp", "max_temperature", "min_temperature"],
        )

    range_keys = ["year", "month", "station_number", "wban_number"]
    deduplicated = deduplicate(
        repartition_if_large(
            _to_site_days(observations), range_keys, deduplicate, in_order=True
        )
    )
    initial_rows = deduplicated.withColumns(
        {"message_id": lit(None), "sent_at": lit(None)}
    )
    return archive_table(observations.sparkSession, path).replace(
        initial_rows, clustered=is_large(observations)
    )


def merge_feed(archive: Table, messages: DataFrame, quarantine_path: str) -> Table:
    """Upsert usable ``messages`` and quarantine the rest. Idempotent, and independent of message order and batching."""
    sent_date = utc_date(col("sent_at"))
    month = month_label(year(sent_date), F.month(sent_date))
    quarantine = Table(
        archive.spark,
        quarantine_path,
        schemas.REJECTED_MESSAGE_SCHEMA,
        "sent_in",
        month,
    ).create_if_missing()
    run_concurrently(
        archive.spark,
        lambda: upsert(
            quarantine, get_rejected_observations(messages), ["message_id"], ["sent_at"]
        ),
        lambda: upsert(
            archive, _to_site_days(messages), SITE_DAY_KEYS, ["sent_at", "message_id"]
        ),
    )
    return archive


def _summarise_station_months(
    site_days: DataFrame, refreshed_at: datetime | None
) -> DataFrame:
    return site_days.groupBy(*STATION_MONTH_KEYS).agg(
        count("*").alias("site_days"),
        *temp_aggregates(),
        lit(refreshed_at).alias("refreshed_at")
    )


def write_summary(archive: Table, path: str) -> Table:
    """Aggregate the full archive by station and month and overwrite the summary table."""
    return summary_table(archive.spark, path).replace(
        _summarise_station_months(archive.read(), refreshed_at=None)
    )


def refresh_summary(summary: Table, archive: Table, messages: DataFrame) -> Table:
    """Recompute the station-months affected by ``messages`` and set their ``refreshed_at``.

    Call this after merging the messages into ``archive``. Aggregates are recomputed rather than adjusted, because a
    correction may replace a month's minimum or maximum.
    """
    affected_keys = _to_site_days(messages).select(*STATION_MONTH_KEYS)
    archive_rows = archive.read_partitions(
        get_affected_partitions(archive, affected_keys)
    )
    affected_rows = lookup_join(
        archive_rows, affected_keys.distinct(), STATION_MONTH_KEYS, "left_semi"
    )
    overwrite_by_key(
        summary,
        materialize(_summarise_station_months(affected_rows, datetime.now(UTC))),
        STATION_MONTH_KEYS,
    )
    return summary
