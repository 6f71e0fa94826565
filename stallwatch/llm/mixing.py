"""Mix data sources according to a curriculum whose weights change during training.

A source's *schedule* lists its weights at evenly spaced points from the start of training (0) to the end (1), with
linear interpolation in between. The area under the schedule sets the source's target word count, and the area up to a
point is its cumulative demand. Each source's documents are sampled in shuffled order, over several epochs if needed. A
document's *position* is the point at which demand reaches its middle word. Sorting by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName, let
from stallwatch.llm.frames import build_row_key, text_or_empty, hash_to_uniform
from stallwatch.llm.shingles import SpaceDelimitedWords
from stallwatch.llm.words import chunk_bounds
from stallwatch.operators.layout import (
    unique_column_name,
    get_shuffle_partitions,
    create_literal_df,
)
from stallwatch.operators.running import running, sum_before
from stallwatch.scratch import materialize

# Adds a ``schedule`` column to a DataFrame that has one row per ``source``.
Curriculum = Callable[[DataFrame], DataFrame]

# Range sizes vary randomly, so give each task several ranges per source to balance the load.
_RANGES_PER_TASK = 4


def _validate_schedule(schedule: Sequence[float]) -> list[float]:
    if not schedule or not all(0 <= weight < float("inf") for weight in schedule):
        raise ValueError(
            "A schedule needs at least one weight, and each must be finite and not negative."
        )
    return [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)


def named_curriculum(schedules: Mapping[str | None, Sequence[float]]) -> Curriculum:
    """Build a curriculum keyed by source name. A single-weight schedule is constant; unlisted sources get weight 0."""
    rows = [
        (source, _validate_schedule(schedule)) for source, schedule in schedules.items()
    ]

    def assign_schedules(sources: DataFrame) -> DataFrame:
        lookup = create_literal_df(
            sources.sparkSession, "named string, schedule array<double>", rows
        )
        joined = sources.join(
            lookup, F.col("source").eqNullSafe(F.col("named")), "left"
        ).drop("named")
        return joined.withColumn("schedule", F.coalesce("schedule", F.lit([0.0, 0.0])))

    return assign_schedules


def round_robin_curriculum(schedules: Sequence[Sequence[float]]) -> Curriculum:
    """Build a curriculum that assigns schedules round-robin to sources sorted in code point order, nulls last."""
    validated = [_validate_schedule(schedule) for schedule in schedules]

    def assign_schedules(sources: DataFrame) -> DataFrame:
        ranked = running(
            sources, [], [F.col("source").isNull(), "source"], rank=sum_before(F.lit(1))
        )
        return ranked.withColumn(
            "schedule",
            F.get(F.lit(validated), (F.col("rank") % len(validated)).cast("int")),
        ).drop("rank")

    return assign_schedules


def word_count(text: ColumnOrName) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""

    @F.arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        chunk_counts = [
            SpaceDelimitedWords(texts[start:end]).counts
            for start, end in chunk_bounds(texts)
        ]
        return pa.chunked_array(chunk_counts, pa.int64()).combine_chunks()

    return count_words(text_or_empty(text).cast("binary"))


class CorpusMix:
    """Samples a corpus according to a curriculum. The constructor computes corpus statistics, which the methods reuse.

    ``budget`` words (by default, the corpus word count) are allocated to sources in proportion to the areas under their
    schedules. Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the
    other sources by weight. Documents are never split, so a source misses its target by at most half a document.
    ``seed`` determines the order, with ties broken by ascending ID, so results are deterministic.

    Null is treated as a regular source. Null and empty texts have no words and are never sampled. Duplicate rows are
    each counted and are sampled together. IDs may be null. Empty input produces empty output. There is no limit on the
    number or size of sources.
    """

    def __init__(
        self,
        docs: DataFrame,
        curriculum: Curriculum,
        budget: int | None = None,
        max_epochs: int = 3,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ) -> None:
        if max_epochs < 1 or (budget or 0) < 0:
            raise ValueError(
                "The mix needs at least one epoch and a budget that is not negative."
            )
        self._docs = docs
        # Wrap the source in a struct to make the join key null-safe.
        source_key = F.struct(F.col(source_col).cast("string").alias("source"))
        self._key = F.struct(
            build_row_key(id_col, text_col).alias("row"), source_key.alias("origin")
        )

        doc_sizes = docs.select(
            self._key.alias("key"), word_count(text_col).alias("size")
        ).select("key.*", "size")
        deduped = doc_sizes.groupBy("row", "origin", "size").agg(
            F.count("*").alias("rows"), F.sum("size").alias("words")
        )
        # Split each source's shuffled order into ranges, total each range, then compute running sums in parallel.
        sort_key = hash_to_uniform("row", F.lit(seed))
        deduped = materialize(
            deduped.withColumn(
                "range",
                F.floor(sort_key * _RANGES_PER_TASK * get_shuffle_partitions(docs)),
            )
        )
        ranges = deduped.groupBy("origin", "range").agg(F.sum("words").alias("words"))
        ranges = ranges.select(
            "origin",
            "range",
            _sum_preceding_words(["origin"], ["range"]).alias("earlier"),
        )

        sources = deduped.groupBy("origin").agg(F.sum("words").alias("source_size"))
        sources = _with_targets(
            curriculum(sources.withColumn("source", F.col("origin.source"))),
            budget,
            max_epochs,
        )
        offsets = deduped.join(ranges.join(sources, "origin"), ["origin", "range"])
        offsets = offsets.withColumn(
            "before",
            F.col("earlier")
            + _sum_preceding_words(["origin", "range"], [sort_key, "row"]),
        )
        self._plan = offsets.withColumn(
            "positions", _compute_epoch_positions(max_epochs)
        )

    def plan(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``positions`` per row.

        ``positions`` has one entry for each time the document is sampled, and ``taken`` is the total words sampled.
        """
        return self._plan.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "rows"))
        ).select(
            "row.doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size("positions")).alias("taken"),
            "positions",
        )

    def training_order(self, position_col: str | None = None) -> DataFrame:
        """Return one row for each time a document is sampled, globally sorted by position.

        Input columns are preserved. If ``position_col`` is set, the position is added or replaced under that name.
        """
        key_col = unique_column_name(self._docs, "_key")
        sort_col = unique_column_name(self._docs, "_position")
        positions = self._plan.select(
            F.struct("row", "origin").alias(key_col), F.col("positions").alias(sort_col)
        )
        joined = self._docs.withColumn(key_col, self._key).join(
            materialize(positions), key_col
        )
        ordered = joined.withColumn(sort_col, F.explode(sort_col)).orderBy(
            sort_col, key_col
        )
        return ordered.withColumns(
            {position_col: F.col(sort_col)} if position_col else {}
        ).drop(key_col, sort_col)


def _sum_preceding_words(
    partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum("words").over(window))


def _with_targets(sources: DataFrame, budget: int | None, max_epochs: int) -> DataFrame:
    """Add each source's ``demand`` (the cumulative area under its schedule) and ``target`` word count.

    Uses water-filling: every target is ``min(cap, level * weight)`` for a common level. Capping the first k sources to
    saturate and splitting the remainder among the others never overestimates that level, and is exact for the right k.
    """
    schedule = F.col("schedule")
    num_steps = F.size("schedule") - 1

    def accumulate_area(areas: Column, step: Column) -> Column:
        trapezoid = (F.get(schedule, step) + F.get(schedule, step + 1)) / (
            2 * num_steps
        )
        return F.array_append(areas, F.get(areas, step) + trapezoid)

    sources = sources.withColumn(
        "demand",
        F.aggregate(F.sequence(F.lit(0), num_steps - 1), F.lit([0.0]), accumulate_area),
    )
    weight = F.get("demand", num_steps)
    cap = max_epochs * F.col("source_size")
    cap_level = F.try_divide(cap, weight)
    # Accumulate from the last source to saturate, so the uncapped weight is computed by addition, not subtraction.
    ranked = running(
        sources,
        [],
        [cap_level.isNull(), -cap_level, "origin"],
        open_weight=sum_before(weight),
        open_cap=sum_before(cap),
    )
    total_words, total_cap = ranked.agg(
        F.sum("source_size"), F.sum(F.when(weight > 0, cap))
    ).first()
    excess_budget = ((total_words or 0) if budget is None else budget) - (
        total_cap or 0
    )
    candidate_level = (F.col("open_cap") + cap + excess_budget) / (
        F.col("open_weight") + weight
    )
    (level,) = ranked.agg(F.max(F.when(weight > 0, candidate_level))).first()
    target = F.least(cap.cast("double"), (level or 0.0) * weight)
    return ranked.select(
        "origin", "source_size", "schedule", "demand", target.alias("target")
    )


def _compute_epoch_positions(max_epochs: int) -> Column:
    """Return a document's position for each epoch in which its midpoint falls within the source's target."""
    midpoint = F.col("before") + F.col("words") / 2
    offsets = F.transform(
        F.lit(list(range(max_epochs))),
        lambda epoch: epoch * F.col("source_size") + midpoint,
    )
    sampled = F.filter(
        offsets, lambda offset: (F.col("size") > 0) & (offset < F.col("target"))
    )
    return F.transform(
        sampled,
        lambda offset: let(
            offset / F.col("target") * F.array_max("demand"), _invert_cumulative_demand
        ),
    )


def _invert_cumulative_demand(area: Column) -> Column:
    """Return the position where demand reaches ``area``: find the schedule step, then solve a quadratic within it."""
    num_steps = F.size("schedule") - 1

    def solve_position(step: Column) -> Column:
        start = F.get("schedule", step)
        end = F.get("schedule", step + 1)
        remaining_area = (area - F.get("demand", step)) * num_steps
        weight_at_position = F.sqrt(
            F.greatest(start * start + 2 * (end - start) * remaining_area, F.lit(0.0))
        )
        return (step + 2 * remaining_area / (start + weight_at_position)) / num_steps

    return let(
        F.size(F.filter("demand", lambda cumulative_area: cumulative_area < area)) - 1,
        solve_position,
    )
