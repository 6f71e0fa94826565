"""Test the physical plan properties that jobs rely on at scale."""

import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.analysis import audits, root_causes, segments
from stallwatch.operators.joins import (
    null_safe_join,
    probably_in,
    salted_join,
    surely_not_in,
)
from stallwatch.plans import (
    digests,
    ingest,
    overview,
    requested,
    rule_upkeep,
    scheduled,
    traces,
)
from stallwatch.sources.inputs import Inputs
from tests.helpers import at, column, completion, make_df, physical_plan, values


def operators(df):
    """Count the occurrences of each operator in the physical plan."""
    return Counter(re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE))


def capture_written_dataframes(job):
    """Run a job and return its result along with every DataFrame it wrote to Parquet."""
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        return job(), [call.args[0]._df for call in write_spy.call_args_list]


def test_top_timeouts_shuffles_once_and_prunes_sql_text(spark, data_dir):
    report = overview.top_timeouts(spark, data_dir)
    assert (
        operators(report)["Exchange"],
        operators(report)["TakeOrderedAndProject"],
    ) == (1, 1)
    assert "sql_text" not in physical_plan(report)
    assert "PushedFilters: [IsNotNull(event_time)]" in physical_plan(report)


def test_scheduled_messages_prune_sql_text_and_limit_to_top_ten_before_shuffle(
    spark, data_dir
):
    inputs = Inputs(spark, data_dir)
    plan = physical_plan(
        scheduled.build_scheduled_messages(inputs.history, inputs.servers)
    )
    assert "sql_text" not in plan
    assert len(re.findall(r"ReadSchema: .*cpu_time", plan)) == 1
    assert plan.count("row_number(), 10, Partial") == 2


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (scheduled.scheduled_report_backfill, "timeout_history"),
        (scheduled.alert_outbox, "timeout_history"),
        (digests.recipient_digests, "timeout_history"),
        (root_causes.storm_root_causes, "request_completions"),
        (segments.risky_segments, "request_completions"),
    ],
)
def test_job_scans_large_table_once(spark, awkward_dir, query, table):
    result, written_dfs = capture_written_dataframes(lambda: query(spark, awkward_dir))
    assert (
        sum(
            physical_plan(df).count(f"{table}.parquet") for df in (*written_dfs, result)
        )
        == 1
    )


def test_ingest_writes_new_sql_text_twice_without_global_sort(spark, awkward_dir):
    _, written_dfs = capture_written_dataframes(
        lambda: ingest.ingest_incremental(spark, awkward_dir)
    )
    _, *new_row_plans = [
        physical_plan(df) for df in written_dfs if "sql_text" in df.columns
    ]
    assert len(new_row_plans) == 2 and not any(
        "rangepartitioning" in plan for plan in new_row_plans
    )


def test_requested_window_bounds_are_pushed_down_to_history_scan(spark, data_dir):
    plan = physical_plan(requested.hourly_timeline(spark, data_dir))
    assert plan.count("timeout_history.parquet") == 1
    assert "GreaterThan(event_time" in plan and "LessThanOrEqual(event_time" in plan
    assert "NestedLoop" not in plan


def test_file_name_filter_is_pushed_down_and_records_are_decoded_once(spark, data_dir):
    plan = physical_plan(traces.trace_top_timeouts_by_database(spark, data_dir))
    assert "StringStartsWith(file_name,timeouts_queries)" in plan
    assert plan.count("regexp_replace(event_data") == 1


def test_field_profile_materializes_only_name_and_length_per_node(spark, awkward_dir):
    _, (documents,) = capture_written_dataframes(
        lambda: audits.trace_field_profile(spark, awkward_dir)
    )
    column_types = {
        dtype for _, dtype in documents.drop("record_id", "event_name").dtypes
    }
    assert column_types == {"array<struct<node_name:string,chars:bigint>>"}


@pytest.mark.parametrize("cells", [50, 200])
def test_segments_are_filtered_before_aggregation_in_bounded_partitions(spark, cells):
    completions = make_df(
        spark,
        schemas.COMPLETION_SCHEMA,
        [completion(i, at(), server_id=i) for i in range(cells)],
    )
    with mock.patch.object(segments, "_CELLS_PER_TASK", 10):
        _, written_dfs = capture_written_dataframes(
            lambda: segments.find_risky_segments(completions)
        )
    plan = physical_plan(written_dfs[-1])
    assert "LeftSemi" in plan and "Expand" not in plan
    assert set(re.findall(r"rangepartitioning\(.*, (\d+)\)", plan)) == {
        str(cells // 10)
    }


def test_suppression_does_not_shuffle_events(spark, data_dir):
    operator_counts = operators(
        rule_upkeep.suppress_exceptions_ignore_case(spark, data_dir)
    )
    assert (operator_counts["BroadcastHashJoin"], operator_counts["Exchange"]) == (1, 0)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_null_safe_join_splits_skewed_key_when_broadcast_is_disabled(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=12).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    lookup_df = skewed_df.groupBy("key").agg(F.max("id").alias("last"))
    joined = (
        null_safe_join(skewed_df, lookup_df, ["key"], how)
        .select("id", "last", F.spark_partition_id().alias("task"))
        .toArrow()
    )
    assert joined.num_rows == 60_000
    assert max(Counter(joined["task"].to_pylist()).values()) < 6_000


def test_salted_join_distributes_skewed_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    configure({"spark.sql.shuffle.partitions": 32})
    skewed_df = spark.range(9_000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    joined = salted_join(skewed_df, skewed_df.groupBy("key").count(), ["key"], "id")
    actual = values(joined, "id", "count", F.spark_partition_id())
    assert [row[:2] for row in actual] == [
        (i, 1 if i % 3 else 3_000) for i in range(9_000)
    ]
    assert max(Counter(row[2] for row in actual).values()) < 900


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = set(
        column(probably_in(spark.range(50_000), "id", spark.range(0, 50_000, 10)), "id")
    )
    assert matched_ids >= set(range(0, 50_000, 10)) and len(matched_ids) < 5_050


def test_bitmap_filters_are_complementary_with_null_keys(spark):
    df = spark.range(50_000).withColumn("key", F.expr("nullif(id, 7)"))
    keys_df = df.filter("id % 10 = 7").select("key")
    matched_ids, unmatched_ids = (
        column(filter_fn(df, "key", keys_df), "id")
        for filter_fn in (probably_in, surely_not_in)
    )
    assert sorted(matched_ids + unmatched_ids) == list(range(50_000)) and not any(
        i % 10 == 7 for i in unmatched_ids
    )
