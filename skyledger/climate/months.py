"""Station-months: daily mean temperatures aggregated into one row per station and month.

Each row has ``station_id``, ``year``, ``month``, a 31-element ``temps`` array with one entry per day, and the count
(``days``) and sum (``total``) of its non-null values. Most analyses join and shuffle this representation, which has
about 30x fewer rows than daily data, and explode it to daily rows only at the end, if at all.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    date_add,
    dayofmonth,
    expr,
    lit,
    make_date,
    posexplode,
    size,
)

from skyledger.climate.validity import is_valid
from skyledger.functions.dates import year_and_month
from skyledger.functions.numbers import array_sum
from skyledger.readings.validation import with_station_id

# A month with fewer readings than this is too incomplete to be compared with other months.
MIN_DAYS_PER_MONTH = 20


def build_station_months(observations: DataFrame) -> DataFrame:
    """Aggregate valid observations into station-months, keeping the highest mean temperature for each day.

    Partial aggregation reduces observations to months before the shuffle, so high-volume stations do not cause skew.
    """
    month_cols = [col(part).cast("int").alias(part) for part in ("year", "month")]
    daily_temps = observations.filter(is_valid()).select(
        "station_number", *month_cols, "day", "mean_temp"
    )
    return with_station_id(_pack_days(daily_temps, "station_number"))


def pack_daily_series(series: DataFrame) -> DataFrame:
    """Aggregate a daily series, such as a gap-filled or adjusted one, into station-months."""
    daily_temps = series.select(
        "station_id",
        *year_and_month(),
        dayofmonth("obs_date").alias("day"),
        "mean_temp",
    )
    return _pack_days(daily_temps, "station_id")


def _pack_days(daily_temps: DataFrame, station_col: str) -> DataFrame:
    day_exprs = ", ".join(
        f"max(if(day = {day}, mean_temp, null))" for day in range(1, 32)
    )
    packed = daily_temps.groupBy(station_col, "year", "month").agg(
        expr(f"array({day_exprs})").alias("temps")
    )
    non_null_temps = array_compact("temps")
    return packed.withColumns(
        {"days": size(non_null_temps), "total": array_sum(non_null_temps)}
    )


def explode_to_days(months: DataFrame) -> DataFrame:
    """Explode non-null ``temps`` values into rows with ``obs_date`` and ``mean_temp``, keeping the other columns."""
    dated = months.withColumn("obs_date", month_start())
    exploded = dated.select("*", posexplode("temps").alias("slot", "mean_temp")).dropna(
        subset="mean_temp"
    )
    return exploded.withColumn("obs_date", date_add("obs_date", "slot")).drop(
        "temps", "slot"
    )


def month_start() -> Column:
    """Return the first date of the month given by ``year`` and ``month``, which corresponds to ``temps[0]``."""
    return make_date("year", "month", lit(1))


def pooled_mean() -> Column:
    """Return an aggregate expression for the mean temperature across months, weighted by day count."""
    return F.sum("total") / F.sum("days")


def get_full_month_means(months: DataFrame) -> DataFrame:
    """Return ``avg_temp`` for each station-month with at least ``MIN_DAYS_PER_MONTH`` readings."""
    full_months = months.filter(col("days") >= MIN_DAYS_PER_MONTH)
    return full_months.select(
        "station_id", "year", "month", (col("total") / col("days")).alias("avg_temp")
    )


def with_normal(months: DataFrame) -> DataFrame:
    """Add ``normal``, the station's mean for the calendar month across all years, and ``years``, the year count."""
    window = Window.partitionBy("station_id", "month")
    normal = F.sum("total").over(window) / F.sum("days").over(window)
    return months.withColumns({"normal": normal, "years": count("*").over(window)})
