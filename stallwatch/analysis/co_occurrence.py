"""Find objects that time out together without generating every pair in large slots.

A slot is a five-minute window on one server, and its size is its object count. The search is an exact set-overlap
join with prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Sort each object's slots by ascending size:
the ``k - 1`` largest are its suffix and the rest its prefix. Two objects that share ``k`` slots must share one in
both prefixes, so only prefix slots generate candidate pairs. Suffix slots are probed afterwards for those pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.basics import floor_to, trimmed
from stallwatch.functions.clock import MINUTE, to_micros
from stallwatch.operators.joins import null_safe_join
from stallwatch.operators.ranking import top_n
from stallwatch.scratch import materialize
from stallwatch.sources.inputs import Inputs

SLOT_LENGTH = 5 * MINUTE

# Slots with more objects than this are split into tiles to distribute the self-join across tasks.
_NAMES_PER_TILE = 500


def frequent_pairs(
    history: DataFrame, min_shared: int = 5, tile_names: int = _NAMES_PER_TILE
) -> DataFrame:
    """Return every pair of objects that share at least ``min_shared`` slots, with its lift."""
    slot = F.struct(
        "server_id", floor_to(to_micros("event_time_utc"), SLOT_LENGTH).alias("start")
    ).alias("slot")
    events = history.dropna(subset=["object_name", "event_time_utc"])
    occurrences = materialize(
        events.groupBy(trimmed("object_name"), slot).agg(F.min("id").alias("id"))
    )
    # Use each object's smallest id as a surrogate key, since it is much shorter than the name.
    objects = occurrences.groupBy("object_name").agg(
        F.min("id").alias("name"), F.count("*").alias("slots")
    )
    objects = materialize(objects.filter(F.col("slots") >= min_shared))
    object_slots = null_safe_join(occurrences, objects, ["object_name"]).select(
        "name", "slot"
    )
    slot_sizes = object_slots.groupBy("slot").agg(F.count("*").alias("crowd"))
    object_slots = materialize(
        null_safe_join(object_slots, slot_sizes, ["slot"]).select(
            "name", F.struct("crowd", "slot.*").alias("slot")
        )
    )

    pairs = _count_shared_slots(object_slots, min_shared, tile_names).filter(
        F.col("slots_together") >= min_shared
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            objects.select("name", F.struct("object_name", "slots")).toDF(
                side, f"of_{side}"
            ),
            side,
        )
    first = F.least("of_a", "of_b")
    second = F.greatest("of_a", "of_b")
    total_slots = occurrences.agg(F.count_distinct("slot").cast("double")).scalar()
    return pairs.select(
        first["object_name"].alias("object_a"),
        second["object_name"].alias("object_b"),
        "slots_together",
        first["slots"].alias("slots_a"),
        second["slots"].alias("slots_b"),
        (
            F.col("slots_together")
            * total_slots
            / (first["slots"].cast("double") * second["slots"])
        ).alias("lift"),
    )


def _count_shared_slots(
    object_slots: DataFrame, min_shared: int, tile_names: int
) -> DataFrame:
    """Compute exact ``slots_together`` for a superset of the pairs ``(a, b)`` sharing at least ``min_shared`` slots."""
    largest_slots = top_n(object_slots, ["name"], [F.desc("slot")], min_shared)
    suffixes = materialize(
        largest_slots.groupBy("name").agg(
            F.min("slot").alias("last_proposing"),
            F.collect_list(F.when(F.col("pos") < min_shared, F.col("slot"))).alias(
                "held_back"
            ),
        )
    )
    prefixes = object_slots.join(suffixes.drop("held_back"), "name").filter(
        F.col("slot") <= F.col("last_proposing")
    )
    pairs = materialize(
        _generate_candidate_pairs(prefixes.select("name", "slot"), tile_names)
    )

    # Any shared slot not yet counted is in the suffix of the object whose prefix ends first.
    with_suffixes = pairs
    for side, other in (("a", "b"), ("b", "a")):
        with_suffixes = with_suffixes.join(
            suffixes.withColumnRenamed("name", side), side
        )
        suffix = F.struct("last_proposing", F.col(other).alias("name"), "held_back")
        with_suffixes = with_suffixes.withColumn(f"tail_{side}", suffix).drop(
            "last_proposing", "held_back"
        )
    probe_suffix = F.least("tail_a", "tail_b")
    probes = with_suffixes.select(
        "a",
        "b",
        probe_suffix["name"].alias("name"),
        F.explode(probe_suffix["held_back"]).alias("slot"),
    )
    matches = probes.join(object_slots, ["name", "slot"], "left_semi").select(
        "a", "b", F.lit(1).alias("count")
    )
    return (
        pairs.unionByName(matches)
        .groupBy("a", "b")
        .agg(F.sum("count").alias("slots_together"))
    )


def _generate_candidate_pairs(prefixes: DataFrame, tile_names: int) -> DataFrame:
    """Return ``(a, b, count)`` of shared prefix slots. Large slots are split into a grid of tiles to limit skew."""
    num_buckets = F.ceil(F.col("slot.crowd") / tile_names)
    hash_bucket = F.pmod(F.xxhash64("name"), num_buckets)
    all_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    left = prefixes.select(
        "slot",
        F.col("name").alias("a"),
        hash_bucket.alias("row"),
        all_buckets.alias("column"),
    )
    right = prefixes.select(
        "slot",
        F.col("name").alias("b"),
        all_buckets.alias("row"),
        hash_bucket.alias("column"),
    )
    return (
        left.join(right, ["slot", "row", "column"])
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .count()
    )


def co_timeout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find object pairs that often time out in the same five-minute slot. High lift suggests lock contention."""
    return frequent_pairs(Inputs(spark, data_dir).history)
