"""What the joins of parcels and facts exchange: rows of parcels and zones, not the many pairs made from them."""

from itertools import takewhile

from dasymetry.operators import allocate
from dasymetry.plans import jobs
from tests.conftest import data_dir


def plan(df):
    """(depth, text) of each node of the optimized plan."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return [(len(line) - len(line.lstrip(" :+-")), line) for line in lines]


def below(nodes, k):
    return [text for _, text in takewhile(lambda node: node[0] > nodes[k][0], nodes[k + 1:])]


def test_parcels_are_picked_by_id_before_they_meet_facts(spark):
    nodes = plan(jobs.combine_levels(spark, data_dir("odd")))
    by_id = [k for k, (_, text) in enumerate(nodes) if "LeftSemi" in text and "parcel_id" in text]
    assert len(by_id) == 2
    assert not any("measure" in text for k in by_id for text in below(nodes, k))


def test_a_shuffled_parcel_meets_one_row_of_facts(spark, monkeypatch):
    monkeypatch.setattr(allocate, "MAX_BROADCAST_FACTS", 0)
    nodes = plan(jobs.join_zone_facts(spark, data_dir("odd")))
    pairs = next(k for k, (_, text) in enumerate(nodes) if "Generate inline" in text)
    assert any("Join Inner" in text for text in below(nodes, pairs))
