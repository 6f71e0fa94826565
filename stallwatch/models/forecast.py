"""Forecast each server's daily timeout count for the coming week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.analysis.trends import daily_counts
from stallwatch.scratch import materialize, new_scratch_path
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.tables import Table

ERROR_METRICS_SCHEMA = "server_days bigint, forecast_squared_error double, last_week_squared_error double, error_ratio double"

HORIZON_DAYS = 7
# Half-life of the exponentially decaying weights used to estimate a server's level.
HALF_LIFE_DAYS = 28


def _explode_date_range(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start, end)).alias("event_date")


def forecast_week(counts: DataFrame, first_day: date) -> DataFrame:
    """Return each server's daily ``forecast`` for the week starting on ``first_day``, using only earlier counts.

    The forecast is the server's level times a fleet-wide weekday factor. Weekly seasonality is estimated across
    the fleet because a single server has too few timeouts to show it.
    """
    start = F.lit(first_day)
    past = counts.filter(F.col("event_date") < start)
    servers = past.groupBy("server_id").agg(F.min("event_date").alias("first_seen"))
    # Skip a server's first day unless it is the only one, because monitoring started partway through it.
    observed = _explode_date_range(
        F.least(F.col("first_seen") + 1, start - 1), start - 1
    )
    days = (
        servers.select("server_id", observed)
        .join(past, ["server_id", "event_date"], "left")
        .fillna(0, ["timeouts"])
    )
    weekday = F.weekday("event_date").alias("weekday")
    factors = F.broadcast(days.groupBy(weekday).agg(F.avg("timeouts").alias("factor")))

    def with_weekday_factor(df: DataFrame) -> DataFrame:
        mean_factor = factors.agg(F.avg("factor")).scalar()
        joined = df.select("*", weekday).join(factors, "weekday", "left")
        return joined.withColumn("factor", F.coalesce("factor", mean_factor))

    weight = F.pow(0.5, F.datediff(start, "event_date") / HALF_LIFE_DAYS)
    level = F.try_divide(
        F.sum(weight * F.col("timeouts")), F.sum(weight * F.col("factor"))
    )
    levels = (
        with_weekday_factor(days)
        .groupBy("server_id")
        .agg(F.zeroifnull(level).alias("level"))
    )
    future = with_weekday_factor(
        levels.select(
            "server_id", "level", _explode_date_range(start, start + (HORIZON_DAYS - 1))
        )
    )
    return future.select(
        "server_id", "event_date", (F.col("level") * F.col("factor")).alias("forecast")
    )


def backtest(history: DataFrame, first_day: date) -> DataFrame:
    """Join the forecast to each day's ``actual`` count and the count from seven days earlier (``last_week``)."""
    counts = materialize(daily_counts(history))
    join_keys = ["server_id", "event_date"]
    lagged_counts = counts.withColumn("event_date", F.col("event_date") + 7)
    return (
        forecast_week(counts, first_day)
        .join(counts.withColumnRenamed("timeouts", "actual"), join_keys, "left")
        .join(
            lagged_counts.withColumnRenamed("timeouts", "last_week"), join_keys, "left"
        )
        .fillna(0, ["actual", "last_week"])
        .select(*join_keys, "actual", "last_week", "forecast")
    )


def forecast_errors(backtest_df: DataFrame) -> DataFrame:
    """Return one row comparing the squared errors of the forecast and the seasonal naive baseline (last week)."""
    forecast_sse, baseline_sse = (
        F.sum((F.col(name) - F.col("actual")) ** 2)
        for name in ("forecast", "last_week")
    )
    return backtest_df.agg(
        F.count("*").alias("server_days"),
        forecast_sse.alias("forecast_squared_error"),
        baseline_sse.alias("last_week_squared_error"),
        F.try_divide(forecast_sse, baseline_sse).alias("error_ratio"),
    )


def timeout_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2024, 3, 20),
) -> DataFrame:
    """Forecast the week from ``first_day``, write the holdout error, and return daily forecasts and actuals."""
    backtest_df = materialize(
        backtest(Inputs(spark, data_dir, output_dir).history, first_day)
    )
    base_dir = output_dir or new_scratch_path(spark, "forecast")
    Table(spark, f"{base_dir}/forecast_errors", ERROR_METRICS_SCHEMA).write(
        forecast_errors(backtest_df)
    )
    return backtest_df
