"""Assign documents to shards using weighted hierarchical hashing, with only Spark built-in functions.

Each key is routed to a region, then a rack, then a shard. At each level, every child gets an exponentially distributed
score from the hash of the key and the child's path, divided by its weight, and the lowest score is selected (Weil et
al., "CRUSH", 2006). A child is selected in proportion to its weight, and its score is independent of its siblings. When
weights change, keys therefore move only into subtrees that gained weight or out of subtrees that lost weight, never
between two unchanged subtrees.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwatch.functions.basics import ColumnOrName, as_column
from stallwatch.llm.frames import hash_to_uniform
from stallwatch.operators.layout import unique_column_name, get_shuffle_partitions

# Use several slices of each shard per task to even out random variation in slice size.
_SLICES_PER_TASK = 4


class Shard(NamedTuple):
    """A leaf of the topology tree. Rack names are scoped to their region; a shard with weight 0 receives no rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_topology(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a topology of equally weighted shards, filling racks and regions sequentially.

    When all regions are full, adding a shard creates a new region, so rows move only to the new shard. Otherwise it
    also increases the weight of its rack and region, which reassigns some rows among existing shards too.
    """
    racks = (number // shards_per_rack for number in range(num_shards))
    return [
        Shard(number, f"region{rack // racks_per_region}", f"rack{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_of(key: ColumnOrName, topology: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Keys are compared as strings, and null is a valid key."""
    if len({shard.number for shard in topology}) < len(topology):
        raise ValueError("Shard numbers must be unique.")
    if not all(0 <= shard.weight < math.inf for shard in topology) or not any(
        shard.weight for shard in topology
    ):
        raise ValueError(
            "Weights must be finite and not negative, and some shard needs a positive one."
        )
    key = as_column(key).cast("string")
    weights = {
        (shard.region, shard.rack, shard.number): shard.weight
        for shard in sorted(topology)
        if shard.weight
    }

    def score_child(child: Column) -> Column:
        return F.struct(
            (-F.log(hash_to_uniform(key, child.path)) / child.weight).alias("wait"),
            child.node.alias("node"),
        )

    node, node_ids = F.lit(0), {(): 0}
    for depth in (1, 2, 3):
        subtree_weights = defaultdict(float)
        for path, weight in weights.items():
            subtree_weights[path[:depth]] += weight
        children = [[] for _ in node_ids]
        parent_ids, node_ids = node_ids, {
            path: path[-1] if depth == 3 else i
            for i, path in enumerate(subtree_weights)
        }
        for path, weight in subtree_weights.items():
            children[parent_ids[path[:-1]]].append(
                {"path": json.dumps(path), "weight": weight, "node": node_ids[path]}
            )
        level = F.from_json(
            F.lit(json.dumps(children)),
            "array<array<struct<path:string,weight:double,node:int>>>",
        )
        node = F.array_min(F.transform(F.get(level, node), score_child)).node
    return node


def assign_shards(
    docs: DataFrame,
    topology: Sequence[Shard],
    key_col: str | None = None,
    keep_order: bool = False,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    The shard depends only on the key (the id by default) and the topology. Slots number each shard's rows consecutively
    from 0 in id hash order, which shuffles them for training. With ``keep_order``, rows read directly from files keep
    their file order instead. In both cases slices are numbered in parallel, so even a large shard or a skewed key is
    spread across tasks.

    All null keys go to the same shard. Rows with duplicate or null ids each get a distinct slot. The text does not
    affect the assignment, and empty input produces empty output.
    """
    shard_col, order_col, slice_col, offset_col = (
        unique_column_name(docs, name)
        for name in ("_shard", "_order", "_slice", "_offset")
    )
    sharded_df = docs.withColumn(shard_col, shard_of(key_col or id_col, topology))
    if keep_order:
        file_name = F.input_file_name()
        input_split = F.struct(
            F.length(file_name).alias("digits"),
            file_name.alias("file"),
            F.input_file_block_start().alias("start"),
        )
        sharded_df = sharded_df.withColumns(
            {slice_col: input_split, order_col: F.monotonically_increasing_id()}
        )
    else:
        num_slices = _SLICES_PER_TASK * get_shuffle_partitions(docs)
        sharded_df = sharded_df.withColumns(
            {
                slice_col: F.floor(hash_to_uniform(id_col) * num_slices),
                order_col: hash_to_uniform(id_col),
            }
        )

    slice_sizes_df = sharded_df.groupBy(shard_col, slice_col).count()
    preceding_slices = (
        Window.partitionBy(shard_col)
        .orderBy(slice_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = slice_sizes_df.select(
        shard_col,
        slice_col,
        F.zeroifnull(F.sum("count").over(preceding_slices)).alias(offset_col),
    )

    # The window and the join use the same partitioning, so the rows are shuffled only once.
    numbered_df = sharded_df.withColumn(
        order_col,
        F.row_number().over(
            Window.partitionBy(shard_col, slice_col).orderBy(order_col, id_col)
        ),
    )
    numbered_df = numbered_df.join(offsets_df, [shard_col, slice_col], "left")
    numbered_df = numbered_df.withColumns(
        {"shard": F.col(shard_col), "slot": F.col(offset_col) + F.col(order_col) - 1}
    )
    return numbered_df.drop(shard_col, order_col, slice_col, offset_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new Parquet directory, partitioned by shard and sorted by slot."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
