"""The hash tree distributes rows by shard weight and moves only the rows that a weight change requires."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from stallwatch.llm.queries import read_table, shard_placement
from stallwatch.llm.sharding import (
    Shard,
    assign_shards,
    even_topology,
    shard_of,
    write_shards,
)
from tests.helpers import values
from tests.llm.corpus import (
    assert_columns_untouched,
    assert_no_python_udfs,
    documents,
    with_conflicting_columns,
)

NUM_KEYS = 40_000


def count_shard_moves(spark, before, after):
    counts_df = (
        spark.range(NUM_KEYS)
        .groupBy(
            shard_of("id", before).alias("old"), shard_of("id", after).alias("new")
        )
        .count()
    )
    return {(old, new): count for old, new, count in counts_df.collect() if old != new}


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    topology = [
        Shard(4, "north", "a", 1),
        Shard(9, "north", "a", 3),
        Shard(2, "north", "b", 0.5),
    ]
    topology += [Shard(7, "south", "a", 5.5)]
    counts_df = (
        spark.range(NUM_KEYS)
        .groupBy(shard_of("id", [*topology, Shard(0, "west", "a", 0)]).alias("shard"))
        .count()
    )
    expected = {shard.number: shard.weight * NUM_KEYS / 10 for shard in topology}
    assert dict(values(counts_df)) == pytest.approx(expected, rel=0.06)


def test_adding_region_moves_only_its_share_of_rows(spark):
    moves = count_shard_moves(spark, even_topology(16), even_topology(17)[::-1])
    assert {new for _, new in moves} == {16}
    assert sum(moves.values()) == pytest.approx(NUM_KEYS / 17, rel=0.08)


def test_increasing_shard_weight_moves_rows_only_into_its_subtrees(spark):
    before = even_topology(24)
    moves = count_shard_moves(
        spark, before, [before[0]._replace(weight=3.0), *before[1:]]
    )
    assert moves
    for old, new in moves:
        same_region = before[old].region == before[0].region
        same_rack = before[old].rack == before[0].rack
        assert new < (1 if same_rack else 4 if same_region else 8)


def test_handles_edge_case_rows_and_colocates_by_shard_key(spark):
    ids = [None, None, 1, 1, *range(2, 58)]
    texts = [None, "", "x" * 500_000] + ["text"] * 57
    sources = ["hot", "hot", None] * 20
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=ids, source=sources), "slot"
    )
    sharded_df = assign_shards(docs, even_topology(8), key_col="source")
    assert_no_python_udfs(sharded_df)
    rows = sharded_df.collect()
    assert_columns_untouched(rows)
    assert_contiguous_slots(rows)
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert len({(row.source, row.shard) for row in rows}) == 2
    assert assign_shards(documents(spark), even_topology(8)).collect() == []


def test_slots_are_independent_of_partition_count_and_written_in_order(
    spark, configure, tmp_path
):
    docs = documents(spark, ["text"] * 300)
    baseline = values(assign_shards(docs, even_topology(3)))
    configure({"spark.sql.shuffle.partitions": 11})
    sharded_df = assign_shards(docs.repartition(5), even_topology(3))
    assert values(sharded_df) == baseline
    write_shards(sharded_df, f"{tmp_path}/shards")
    slots_by_shard = [
        pq.read_table(f"{tmp_path}/shards/shard={shard}")["slot"].to_pylist()
        for shard in range(3)
    ]
    assert sum(map(len, slots_by_shard)) == 300 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard
    )


def test_keep_order_preserves_row_order_across_file_splits(spark, configure, tmp_path):
    ordered_df = spark.range(6_000, numPartitions=5).selectExpr(
        "id AS step", "id % 700 AS doc_id"
    )
    ordered_df.write.option("parquet.block.size", 2_000).parquet(f"{tmp_path}/ordered")
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 4_000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    sharded_df = assign_shards(
        spark.read.parquet(f"{tmp_path}/ordered"), even_topology(4), keep_order=True
    )
    assert_no_python_udfs(sharded_df)
    row_counts = Counter()
    for _, shard, slot in values(sharded_df, "step", "shard", "slot"):
        assert slot == row_counts[shard]
        row_counts[shard] += 1
    assert row_counts.total() == 6_000


@pytest.mark.parametrize(
    "topology", [[], [Shard(0, "r", "a", -1)], [Shard(0, "r", "a"), Shard(0, "r", "b")]]
)
def test_rejects_invalid_topology(topology):
    with pytest.raises(ValueError):
        shard_of("id", topology)


def test_shard_placement_query_assigns_every_document(spark, data_dir):
    texts = dict(values(read_table(spark, data_dir, "documents"), "doc_id", "text"))
    rows = shard_placement(spark, data_dir).collect()
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == expected
