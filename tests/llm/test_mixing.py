import pytest

from dasymetry.llm import mixing
from tests.llm.helpers import SCHEMA, prose


def targets(sizes):
    """Share by weight, fix the sources over their limit, share the rest again, until none is over."""
    names = sorted((s for s in sizes if s is not None), key=str) + [s for s in sizes if s is None]
    weight, fixed = {s: i % 3 + 1 for i, s in enumerate(names)}, {}
    while True:
        free = [s for s in names if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: 3 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


def test_sources_reach_their_targets(spark):
    rows = [(i, prose(i, i * 37 % 90 + 1), "en", [None, "a", "b", "é", "B", "tiny"][i % 5 if i % 60 else 5], 1) for i in range(1200)]
    rows += [(5000, None, "en", "a", 1), (5001, "", "en", "empty", 1)]
    d = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix(d).collect()
    sizes = {}
    for r in got:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    expected = targets(sizes)
    for source, target in expected.items():
        own = [r for r in got if r["source"] == source]
        assert all(r["target"] == pytest.approx(target) and r["source_size"] == sizes[source] for r in own)
        assert abs(sum(r["size"] * r["copies"] for r in own) - target) <= 0.01 * target + 1
    assert len(got) == len(rows) and all(0 <= r["copies"] <= 3 for r in got)
    assert sorted(mixing.mix(d.repartition(7)).select("doc_id", "copies").collect()) == sorted(
        (r["doc_id"], r["copies"]) for r in got)


def test_extra_columns_keep_their_values_and_rows_of_one_id_reach_the_targets(spark):
    extra = ("mean", "low", "tilt", "full", "step", "shifts", "draw", "doc", "_source", "a.b")
    rows = [(7, prose(i, 10), "en", "ab"[i % 2], 1) for i in range(1000)]
    d = spark.createDataFrame(rows, SCHEMA).selectExpr("*", *(f"'{name}' AS `{name}`" for name in extra))
    got = mixing.mix(d).collect()
    assert all(r[name] == name for r in got for name in extra)
    for source in "ab":
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 0.01 * own[0]["target"] + 1


def test_no_documents(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).collect() == []
