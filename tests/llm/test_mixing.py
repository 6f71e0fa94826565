"""Tests for corpus mixing: per-source targets, upsampling and training order."""

from collections import Counter

import numpy as np
import pytest

from stallwatch.llm.mixing import CorpusMix, named_curriculum, round_robin_curriculum
from stallwatch.llm.plain_sql import MIX_TARGETS_SQL
from stallwatch.llm.queries import curriculum_mix, read_table
from stallwatch.scratch import materialize
from tests.helpers import assert_matches_sql, values
from tests.llm.corpus import (
    assert_columns_untouched,
    documents,
    with_conflicting_columns,
)


def test_training_order_follows_integral_of_each_schedule(spark):
    schedules = {"fading": (4, 0), "late": (0, 0, 1, 5), None: (1,)}
    sources = [*schedules, "unnamed"] * 600
    docs = documents(spark, ["two words"] * len(sources), source=sources)
    ordered_rows = (
        CorpusMix(docs, named_curriculum(schedules)).training_order("due").collect()
    )
    assert [row.due for row in ordered_rows] == sorted(row.due for row in ordered_rows)

    grid = np.linspace(0, 1, 6_001)
    weights = {
        name: np.interp(grid, np.linspace(0, 1, len(knots)), knots)
        for name, knots in schedules.items()
    }
    total_area = sum(np.trapezoid(curve, grid) for curve in weights.values())
    for progress in (0.1, 0.3, 0.5, 0.8, 1):
        cumulative_counts = Counter(
            row.source for row in ordered_rows if row.due <= progress
        )
        area_by_source = {
            name: np.trapezoid(curve[grid <= progress], grid[grid <= progress])
            for name, curve in weights.items()
        }
        assert cumulative_counts.keys() <= area_by_source.keys()
        expected = [2_400 * area / total_area for area in area_by_source.values()]
        assert [cumulative_counts[name] for name in area_by_source] == pytest.approx(
            expected, abs=1
        )
    # Every document in a source is used once before any is repeated.
    assert (
        len(
            {
                row.doc_id
                for row in [row for row in ordered_rows if row.source == "fading"][:600]
            }
        )
        == 600
    )
    assert (
        CorpusMix(docs.repartition(5), named_curriculum(schedules))
        .training_order("due")
        .collect()
        == ordered_rows
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sources = ["B"] * 870 + ["a"] * 110 + ["é"] * 10 + [None] * 10
    plan = (
        CorpusMix(
            documents(spark, ["word"] * 1_000, source=sources),
            round_robin_curriculum([[1], [2], [3]]),
        )
        .plan()
        .collect()
    )
    expected = {"B": 610, "a": 330, "é": 30, None: 30}
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    assert {
        name: sum(row.taken for row in plan if row.source == name) for name in expected
    } == expected
    assert max(row.taken for row in plan) == 3


def test_handles_edge_case_rows_when_budget_exceeds_all_caps(spark):
    texts = [None, " ", "a b", "a b", "x " * 100_000]
    ids = [0, 1, 2, 2, None]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=ids, source=["void", "s", "s", "s", None])
    )
    mix = CorpusMix(docs, round_robin_curriculum([[1, 2]]), budget=10**9, max_epochs=2)
    expected = [(None, 100_000, 200_000), (0, 0, 0), (1, 0, 0), (2, 2, 4), (2, 2, 4)]
    assert values(mix.plan(), "doc_id", "size", "taken") == expected
    ordered_df = mix.training_order()
    assert ordered_df.columns == docs.columns
    rows = ordered_df.collect()
    assert_columns_untouched(rows)
    assert Counter(row.doc_id for row in rows) == {2: 4, None: 2}


def test_empty_input_returns_no_rows(spark):
    assert (
        CorpusMix(documents(spark), round_robin_curriculum([[1]])).plan().collect()
        == []
    )


@pytest.mark.parametrize("schedule", [[], [1, -1], [float("nan")]])
def test_rejects_invalid_schedule(schedule):
    with pytest.raises(ValueError, match="schedule"):
        named_curriculum({"web": schedule})


def test_query_meets_each_source_target_within_half_a_document(spark, data_dir):
    plan = materialize(curriculum_mix(spark, data_dir))
    assert_matches_sql(
        plan.select("doc_id", "size", "source_size", "target"),
        data_dir,
        MIX_TARGETS_SQL,
    )
    by_source = plan.join(read_table(spark, data_dir, "documents"), "doc_id").groupBy(
        "source", "target"
    )
    for source in by_source.agg({"taken": "sum", "size": "max"}).collect():
        assert abs(source["sum(taken)"] - source.target) <= source["max(size)"] / 2
