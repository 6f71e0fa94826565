"""Test sketch, sample and model error bounds against exact results and held-out data."""

import math
import random
from collections import defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from stallwatch import schemas
from stallwatch.analysis import impact, statements, workload
from stallwatch.models import forecast, patience, profiles, risk, rule_suggestions
from stallwatch.models.classifier import Classifier, NotConvergedError
from stallwatch.plain_sql import load_sql
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.tables import Table
from tests.helpers import (
    at,
    completion,
    make_df,
    record,
    make_exception_rule,
    run_sql,
    values,
    write_tables,
)

BOTH_DATA_SETS = pytest.mark.parametrize(
    "folder", ["data_dir", "awkward_dir"], indirect=True
)


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


@BOTH_DATA_SETS
def test_approx_percentiles_are_within_rank_error(spark, folder):
    durations_by_key = defaultdict(list)
    for row in set(
        Inputs(spark, folder)
        .completions.filter("result_code = 0 and duration is not null")
        .collect()
    ):
        if row.event_name in (schemas.RPC_EVENT, schemas.BATCH_EVENT):
            durations_by_key[
                row.server_id, row.username and row.username.rstrip(" ")
            ].append(row.duration)
    for row in workload.approx_duration_percentiles(spark, folder).collect():
        durations = sorted(durations_by_key.pop((row.server_id, row.username)))
        assert (row.requests, row.max_duration) == (len(durations), durations[-1])
        for estimate, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            low = math.floor((quantile - 0.002) * row.requests)
            high = math.ceil((quantile + 0.002) * row.requests)
            assert estimate in durations[max(low - 1, 0) : high + 1]
    assert not durations_by_key


@BOTH_DATA_SETS
def test_approx_weekly_reach_is_close_to_exact_counts(spark, folder):
    exact = {
        row[:2]: row[2:] for row in run_sql(folder, load_sql("exact_weekly_reach"))[1]
    }
    estimated = {
        row[:2]: row[2:] for row in impact.approx_weekly_reach(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, (timeouts, *reach_counts) in exact.items():
        assert estimated[key] == (
            timeouts,
            *(pytest.approx(count, rel=0.03) for count in reach_counts),
        )


def test_sample_is_unbiased_and_independent_of_partitioning(spark, data_dir):
    history = Inputs(spark, data_dir).history
    populations = defaultdict(list)
    for name, *row in values(
        history.dropna(subset=["object_name", "sql_text"]),
        "object_name",
        "id",
        "sql_text",
    ):
        populations[name.rstrip(" ")].append(tuple(row))
    sample = values(statements.sample_example_timeouts(spark, data_dir))
    recurring = sorted(name for name, rows in populations.items() if len(rows) >= 10)
    assert [row[:3] for row in sample] == [
        (name, n, len(populations[name])) for name in recurring for n in (1, 2, 3)
    ]
    relative_ranks = [
        (sorted(populations[name]).index((key, text)) + 0.5) / size
        for name, _, size, key, _, text in sample
    ]
    assert abs(fmean(relative_ranks) - 0.5) < 1.2 / math.sqrt(len(sample))
    assert values(statements.sample_examples(history.repartition(7))) == sample
    assert values(statements.sample_examples(history, seed=1)) != sample


def test_risk_model_ranks_held_out_timeouts_and_scores_unseen_requests(
    spark, data_dir, tmp_path
):
    scored = values(
        risk.timeout_risk_model(spark, data_dir, str(tmp_path)), "timed_out", "risk"
    )
    labels, risks = map(np.array, zip(*scored))
    auc = (np.sign(risks[labels][:, None] - risks[~labels]).mean() + 1) / 2
    assert auc >= 0.65 and abs(risks.mean() - labels.mean()) <= 0.08

    model = risk.RiskModel(spark, str(tmp_path))
    assert model.quality.read().first().area_under_roc == pytest.approx(auc, abs=0.01)
    requests = [
        completion(1, at(days=9)),
        completion(2, None, schemas.SUCCESS, 0, writes=9),
        {"event_id": 3},
    ]
    first, second, null_features = values(
        model.score(make_df(spark, schemas.COMPLETION_SCHEMA, requests)),
        "event_id",
        "risk",
    )
    assert first[1] == second[1] and 0 < null_features[1] < 1


def test_risk_model_learns_from_second_argument_and_retrains_in_same_directory(
    spark, tmp_path
):
    for risky_region in (0, 1):
        calls = [
            (
                f"exec usp_a @Id={i % 3}, @Region={i % 2}",
                schemas.TIMEOUT * (i % 2 == risky_region),
            )
            for i in range(400)
        ]
        completions = [
            completion(i, at(hours=i), code, sql_text=text)
            for i, (text, code) in enumerate(calls)
        ]
        source = write_tables(tmp_path / "in", request_completions=completions)
        scored = risk.timeout_risk_model(spark, source, f"{tmp_path}/out")
        assert all(
            abs(probability - timed_out) < 0.2
            for timed_out, probability in values(scored, "timed_out", "risk")
        )


def test_training_raises_when_not_converged(spark, tmp_path):
    training_df = spark.range(300).selectExpr(
        "string(id % 7) AS kind", "id % 7 = 0 OR id % 5 = 0 AS failed"
    )
    with pytest.raises(NotConvergedError):
        Classifier(spark, str(tmp_path), ["kind"]).train(
            training_df, "failed", max_iterations=1
        )


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, data_dir, tmp_path
):
    result = forecast.timeout_volume_forecast(spark, data_dir, str(tmp_path))
    _, _, actual, last_week, predicted = map(np.array, zip(*values(result)))
    error_ratio = ((predicted - actual) ** 2).sum() / ((last_week - actual) ** 2).sum()
    assert error_ratio <= 0.8 and predicted.min() >= 0
    metrics_table = Table(
        spark, f"{tmp_path}/forecast_errors", forecast.ERROR_METRICS_SCHEMA
    )
    assert metrics_table.read().first().error_ratio == pytest.approx(error_ratio)
    training_df = Inputs(spark, data_dir).history.filter(
        F.col("event_time").cast("date") < "2024-03-20"
    )
    assert [
        row[-1] for row in values(forecast.backtest(training_df, date(2024, 3, 20)))
    ] == pytest.approx(predicted)


def test_resource_profile_clusters_are_compact_and_converged(spark, data_dir, tmp_path):
    assignments = values(
        profiles.resource_profile_clusters(spark, data_dir, str(tmp_path))
    )
    rows = values(
        Inputs(spark, data_dir)
        .history.select("id", "duration", *profiles.RESOURCES)
        .dropna()
    )
    rows = np.array([row for row in rows if row[1] > 0 and min(row[2:]) >= 0])
    ids, clusters, distances = map(np.array, zip(*assignments))
    assert list(ids) == list(rows[:, 0])
    points = np.log1p(rows[:, 2:] / (rows[:, 1:2] / 1e6))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), clusters]
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert (distances**2).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 5
    saved = np.array(
        values(
            Table(
                spark, f"{tmp_path}/resource_profiles", profiles.PROFILE_SCHEMA
            ).read()
        )
    )
    assert list(saved[:, 1]) == list(np.bincount(clusters)) and saved[
        :, 2:
    ] == pytest.approx(centroids)


@pytest.mark.parametrize("different", [1, 4])
def test_nearly_identical_points_form_separate_clusters(spark, different):
    zero_usage = dict.fromkeys(profiles.RESOURCES, 0)
    rows = [
        zero_usage | {"id": i, "duration": 10**6, "cpu_time": 9000 + i % different}
        for i in range(20)
    ]
    assignments, _ = profiles.cluster_points(
        profiles.build_resource_features(make_df(spark, schemas.HISTORY_SCHEMA, rows))
    )
    assert (
        len({(key % different, cluster) for key, cluster, _ in assignments.collect()})
        == different
    )
    assert {cluster for _, cluster, _ in assignments.collect()} == set(range(different))


def test_suggests_rule_only_for_probe_suppressed_in_another_database(spark, tmp_path):
    templates = {
        "usp_ping": "exec usp_ping @Probe={}",
        "usp_order": "exec usp_order @Id={}",
    }
    calls = list(enumerate(list(templates.items()) * 20))
    records = [
        record(i, at(hours=i), name=name, text=template.format(i))
        for i, (name, template) in calls
    ]
    base_row = {
        "server_id": 1,
        "username": "app",
        "database_name": "depot",
        "query_type": "rpc",
    }
    history = [
        base_row
        | {
            "id": i,
            "event_time": at(hours=3 * i),
            "object_name": name,
            "sql_text": template.format(i),
        }
        for i, (name, template) in calls
    ]
    source = write_tables(
        tmp_path,
        trace_events=records,
        timeout_history=history,
        exception_rules=[make_exception_rule("usp_ping")],
    )
    suggestions = rule_suggestions.suggest_exception_rules(spark, source)
    assert values(suggestions, "sql_text", "database_name", "would_hide") == [
        ("exec usp[_]ping @Probe=", "depot", 20)
    ]


def test_suggests_rule_for_every_injected_noise_pattern(spark, tmp_path):
    names = ["usp_ping", "usp_a"] * 20
    records = [
        record(i, at(hours=i), name=name, text=f"exec {name}")
        for i, name in enumerate(names)
    ]
    base_row = {"server_id": 1, "username": "app", "query_type": "rpc"}
    base_row |= {"object_name": "usp_ping", "sql_text": "exec usp_ping"}
    history = [
        base_row | {"id": i, "event_time": at(hours=i), "database_name": f"db{i % 60}"}
        for i in range(180)
    ]
    source = write_tables(
        tmp_path,
        trace_events=records,
        timeout_history=history,
        exception_rules=[make_exception_rule("usp_ping")],
    )
    suggestions = rule_suggestions.suggest_exception_rules(spark, source)
    assert values(suggestions, "pos", "would_hide") == [
        (pos, 3) for pos in range(1, 61)
    ]


def test_completion_rates_account_for_censoring_by_client_timeouts(spark):
    rng = random.Random(4)
    requests = [(rng.uniform(0, 100), rng.choice([15, 30, 120])) for _ in range(6000)]
    rows = [
        completion(
            i,
            at(hours=1),
            schemas.TIMEOUT if duration > timeout else schemas.SUCCESS,
            min(duration, timeout),
        )
        for i, (duration, timeout) in enumerate(requests)
    ]
    rates = patience.estimate_completion_rates(
        make_df(spark, schemas.COMPLETION_SCHEMA, rows), limits=(10, 60, 100)
    )
    expected = {10: 0.1, 60: 0.6, 100: 1}
    assert dict(values(rates, "limit_seconds", "finishing_share")) == pytest.approx(
        expected, abs=0.03
    )
