from collections import Counter

from dasymetry.llm import queries, ring
from tests.conftest import data_dir
from tests.llm.helpers import docs


def test_counts_differ_by_one_and_slots_have_no_gaps(spark):
    rows = queries.shard_documents(spark, data_dir("odd")).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    sizes = [len(s) for s in slots.values()]
    assert len(rows) == 1000 and len(slots) == 24 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_reruns_and_row_order_give_the_same_shards(spark):
    d = docs(spark, [str(i % 50) for i in range(400)])
    assert sorted(ring.assign_shards(d, 7).collect()) == sorted(ring.assign_shards(d.repartition(5), 7).collect())


def test_one_more_shard_moves_few_rows(spark):
    d = spark.range(20000).withColumnRenamed("id", "doc_id")
    old = {r[0]: r[1] for r in ring.assign_shards(d, 10, slack=0.1).select("doc_id", "shard").collect()}
    new = {r[0]: r[1] for r in ring.assign_shards(d, 11, slack=0.1).select("doc_id", "shard").collect()}
    assert max(Counter(new.values()).values()) <= 20000 * 1.1 / 11 + 1
    assert sum(old[k] != new[k] for k in old) < 0.2 * len(old)  # a plain modulo moves 91 %


def test_repeated_keys_spread_over_shards_when_one_is_full(spark):
    d = spark.createDataFrame([(1, "x")] * 300 + [(None, None)] * 30, "doc_id long, shard string")
    got = ring.assign_shards(d, 3).groupBy("shard").count().collect()
    assert [r["count"] for r in got] == [110, 110, 110]


def test_empty_table(spark):
    assert ring.assign_shards(docs(spark, []), 4).collect() == []
