"""Server capacity analysis: timeout rate by request concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallwatch.functions.basics import exact_product
from stallwatch.functions.events import is_timeout
from stallwatch.operators.feed import distinct_requests, with_span
from stallwatch.operators.running import running, sum_before
from stallwatch.sources.inputs import Inputs

# A load band is overloaded when it reaches both this timeout count and this multiple of the server's lower-band rate.
OVERLOAD_TIMEOUTS = 5
OVERLOAD_FACTOR = 2


def rates_by_load(completions: DataFrame) -> DataFrame:
    """Compute request counts, timeout counts and timeout rates per server and ``load_band``.

    A request's load is the number of other requests running when it starts; bands begin at 0, 1, 2, 4, 8 and so on.
    Load is computed as a running sum over start and end events, which avoids a self-join.
    """
    spans = with_span(
        completions.filter(
            F.col("event_time_utc").isNotNull() & (F.col("duration") > 0)
        )
    )
    requests = distinct_requests(spans, "server_id", "start", "end", "result_code")
    endpoints = requests.select(
        "server_id",
        "result_code",
        F.posexplode(F.array("start", "end")).alias("ends", "at"),
    )
    is_start = F.col("ends") == 0
    load_deltas = endpoints.groupBy("server_id", "at").agg(
        F.count_if(is_start).alias("requests"),
        F.count_if(is_start & is_timeout()).alias("timeouts"),
        F.sum(F.when(is_start, 1).otherwise(-1)).alias("change"),
    )
    load = F.col("before") + F.col("change") - 1
    band = (
        F.when(load > 0, F.pow(2, F.length(F.bin(load)) - 1))
        .otherwise(0)
        .cast("bigint")
    )
    band_counts = (
        running(load_deltas, ["server_id"], ["at"], before=sum_before("change"))
        .filter(F.col("requests") > 0)
        .groupBy("server_id", band.alias("load_band"))
        .agg(F.sum("requests").alias("requests"), F.sum("timeouts").alias("timeouts"))
    )
    lower_window = (
        Window.partitionBy("server_id")
        .orderBy("load_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lower_requests = F.sum("requests").over(lower_window)
    lower_timeouts = F.sum("timeouts").over(lower_window)
    is_spike = exact_product("timeouts", lower_requests) >= exact_product(
        OVERLOAD_FACTOR * lower_timeouts, "requests"
    )
    return band_counts.withColumns(
        {
            "timeout_rate": F.col("timeouts") / F.col("requests"),
            "lower_rate": lower_timeouts / lower_requests,
            "overloaded": F.coalesce(
                (F.col("timeouts") >= OVERLOAD_TIMEOUTS) & is_spike, F.lit(False)
            ),
        }
    )


def overload_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the concurrency levels at which each server's timeout rate spikes."""
    return rates_by_load(Inputs(spark, data_dir).completions)
