"""Checks and projections over loaded sales: unusual day partitions and short-term forecasts.

Both work on per-store daily aggregates, so their joins move one row per
store and day (or store and weekday), never one per order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.functions.dates import compact_day
from tidemill.operators.rollup import AMOUNT_TYPE, day_store_item_rollup
from tidemill.tables import read_table

# A robust z-score above this flags a store-day.
ANOMALY_Z = 3.5
# Days of history a store needs on a weekday before that weekday is scored.
MIN_HISTORY_DAYS = 4
# A store is expected on a weekday if it sold on at least this share of such days in the history.
EXPECTED_SHARE = 0.9
# Scale a median (or mean) absolute deviation to a standard deviation under normal noise.
MAD_SCALE = 1.4826
MEAN_AD_SCALE = 1.2533
# Recent days that set a store's forecast level, and the forecast horizon in days.
LEVEL_DAYS = 28
HORIZON_DAYS = 7


def store_day_volume(rows: DataFrame, n_col: str) -> DataFrame:
    """Rows and amount per (cdate, store_id), undated rows left out."""
    return (
        rows.where(F.col("cdate").isNotNull())
        .groupBy("cdate", "store_id")
        .agg(F.count(F.lit(1)).alias(n_col), F.sum("amount").cast(AMOUNT_TYPE).alias("amount"))
        .withColumn("weekday", F.dayofweek("cdate"))
    )


def _robust_z(x: str, median: str, mad: str, mean_ad: str, floor: F.Column) -> F.Column:
    """Deviation from the median in robust standard deviations.

    When more than half the history sits on the median (MAD 0) the mean
    absolute deviation sets the spread instead, and a floor (one row for
    counts, one percent of the median for amounts) keeps a history without
    any variation from making every change infinite.
    """
    spread = F.when(F.col(mad) > 0, F.col(mad) * F.lit(MAD_SCALE)).otherwise(
        F.greatest(F.col(mean_ad) * F.lit(MEAN_AD_SCALE), floor)
    )
    return (F.col(x).cast("double") - F.col(median)) / spread


def missing_store_days(volume: DataFrame, history: DataFrame, share: float = EXPECTED_SHARE) -> DataFrame:
    """Store-days without any row on the days of ``volume``, for stores that nearly always sell on that weekday.

    Both inputs are results of ``store_day_volume``; so is this one, with no rows and an amount of zero.
    """
    days = history.groupBy("weekday").agg(F.count_distinct("cdate").alias("days"))
    regular = (
        history.groupBy("weekday", "store_id").agg(F.count(F.lit(1)).alias("sold")).join(days, "weekday")
        .where((F.col("sold") >= MIN_HISTORY_DAYS) & (F.col("sold") >= share * F.col("days")))
    )
    expected = volume.select("cdate", "weekday").distinct().join(regular, "weekday")
    return expected.join(volume, ["cdate", "store_id"], "left_anti").select(
        "cdate", "store_id", F.lit(0).cast("long").alias("n_rows"), F.lit(0).cast(AMOUNT_TYPE).alias("amount"), "weekday"
    )


def volume_anomalies(candidate: DataFrame, history: DataFrame, z: float = ANOMALY_Z) -> DataFrame:
    """Score each candidate store-day against the store's history on the same weekday.

    ``candidate`` holds the rows a reload would publish (one per day, store
    and item); ``history`` the rows already loaded.  The baseline is the
    median and the median absolute deviation of the history's daily row
    counts and amounts, which outliers in the history barely move.

    A store that nearly always sells on a weekday but has no rows on such a day
    of the candidate gets a row for it, an anomaly with the reason ``missing``.
    """
    cand = store_day_volume(candidate, "n_rows")
    hist = store_day_volume(history, "n_rows")
    cand = cand.unionByName(missing_store_days(cand, hist))
    base = hist.groupBy("store_id", "weekday").agg(
        F.count(F.lit(1)).alias("history_days"),
        F.percentile_approx(F.col("n_rows").cast("double"), 0.5, 10000).alias("median_rows"),
        F.percentile_approx(F.col("amount").cast("double"), 0.5, 10000).alias("median_amount"),
    )
    dev = (
        hist.join(base, ["store_id", "weekday"])
        .groupBy("store_id", "weekday")
        .agg(
            F.percentile_approx(F.abs(F.col("n_rows") - F.col("median_rows")), 0.5, 10000).alias("mad_rows"),
            F.percentile_approx(F.abs(F.col("amount").cast("double") - F.col("median_amount")), 0.5, 10000).alias("mad_amount"),
            F.avg(F.abs(F.col("n_rows") - F.col("median_rows"))).alias("mean_ad_rows"),
            F.avg(F.abs(F.col("amount").cast("double") - F.col("median_amount"))).alias("mean_ad_amount"),
        )
    )
    scored = (
        cand.join(base, ["store_id", "weekday"], "left")
        .join(dev, ["store_id", "weekday"], "left")
        .withColumn("z_rows", _robust_z("n_rows", "median_rows", "mad_rows", "mean_ad_rows", F.lit(1.0)))
        .withColumn(
            "z_amount",
            _robust_z("amount", "median_amount", "mad_amount", "mean_ad_amount", F.greatest(F.abs("median_amount") * 0.01, F.lit(0.01))),
        )
    )
    has_history = F.coalesce(F.col("history_days"), F.lit(0)) >= MIN_HISTORY_DAYS
    rows_out = has_history & F.coalesce(F.abs("z_rows") > z, F.lit(False))
    amount_out = has_history & F.coalesce(F.abs("z_amount") > z, F.lit(False))
    missing = F.col("n_rows") == 0
    return scored.select(
        compact_day(F.col("cdate")).alias("part"),
        "cdate",
        "store_id",
        "weekday",
        "n_rows",
        "amount",
        F.coalesce("history_days", F.lit(0)).alias("history_days"),
        "median_rows",
        "median_amount",
        "z_rows",
        "z_amount",
        (missing | rows_out | amount_out).alias("is_anomaly"),
        F.when(missing, F.lit("missing"))
        .when(rows_out & amount_out, F.lit("rows_and_amount"))
        .when(rows_out, F.lit("rows"))
        .when(amount_out, F.lit("amount"))
        .when(~has_history, F.lit("too_little_history"))
        .alias("reason"),
    )


def daily_volume_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-days of the order lines whose volume or amount is unusual for that store and weekday."""
    candidate = day_store_item_rollup(read_table(spark, tables_dir, "trade_order_lines"))
    history = read_table(spark, tables_dir, "mart_store_item_day")
    return volume_anomalies(candidate, history)


def daily_store_amounts(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("cdate").isNotNull())
        .groupBy("store_id", "cdate")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("amount"))
    )


def weekday_profile_forecast(daily: DataFrame, level_days: int = LEVEL_DAYS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast = recent level x weekday factor, for ``horizon`` days after the last day of the data.

    The level is a store's mean daily amount over its last ``level_days``
    days of data; a weekday's factor is its mean amount over the store's
    whole history divided by the store's overall daily mean (1 without data).
    """
    # one value, computed from per-partition maxima
    last_day = daily.agg(F.max("cdate")).first()[0]
    w_recent = Window.partitionBy("store_id").orderBy(F.col("cdate").desc())
    ranked = daily.withColumn("recency", F.row_number().over(w_recent))
    level = (
        ranked.where(F.col("recency") <= level_days)
        .groupBy("store_id")
        .agg(F.avg("amount").alias("level"), F.count(F.lit(1)).alias("basis_days"))
    )
    overall = daily.groupBy("store_id").agg(F.avg("amount").alias("overall_mean"))
    by_weekday = (
        daily.withColumn("weekday", F.dayofweek("cdate"))
        .groupBy("store_id", "weekday")
        .agg(F.avg("amount").alias("weekday_mean"))
    )
    horizons = (
        level.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("forecast_date", F.date_add(F.lit(last_day), F.col("horizon")))
        .withColumn("weekday", F.dayofweek("forecast_date"))
    )
    factor = F.when(F.col("overall_mean") != 0, F.col("weekday_mean") / F.col("overall_mean")).otherwise(F.lit(1.0))
    return (
        horizons.join(overall, "store_id", "left")
        .join(by_weekday, ["store_id", "weekday"], "left")
        .select(
            "store_id",
            "forecast_date",
            F.col("horizon").cast("int").alias("horizon"),
            (F.col("level") * F.coalesce(factor, F.lit(1.0))).cast(AMOUNT_TYPE).alias("forecast_amount"),
            "basis_days",
        )
    )


def store_day_amount_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's daily sales amount forecast for the seven days after the loaded history."""
    return weekday_profile_forecast(daily_store_amounts(read_table(spark, tables_dir, "trade_order_lines")))
