"""The neighbourhood estimate on a hand-computed case, its edge cases, and a per-parcel brute force."""

import json

import pytest
from pyspark.sql import functions as F

from dasymetry.operators import spatial
from dasymetry.plans import demographics as D
from dasymetry.plans import jobs
from dasymetry.sources.tables import SCHEMAS
from tests.compare import multiset
from tests.conftest import data_dir

TS = "2020-01-01 00:00:00"


def rect(x0, x1, y0=0, y1=1):
    return f"POLYGON (({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0}))"


def region_json(x0, x1):
    return json.dumps({"type": "Polygon", "coordinates": [[[x0, 0], [x1, 0], [x1, 10], [x0, 10], [x0, 0]]]})


def frames(spark, units=None, orders=(0, 1), extra_facts=(), extra_regions=()):
    units = units or {"p1": 1.0, "p2": 3.0, "p3": 4.0, "p4": 1.0, "p5": 1.0}
    parcels = spark.createDataFrame([
        ("p1", "510131001001000", units["p1"], None, None, rect(0, 1), 4326, None),
        ("p2", "510131001001001", units["p2"], None, None, rect(9, 10), 4326, None),
        ("p3", "510131001002000", units["p3"], None, None, rect(12, 13), 4326, None),
        ("p4", "510131001002001", units["p4"], None, None, rect(30, 31), 4326, None),
        ("p5", "51013100100", units["p5"], None, None, rect(2, 3), 4326, None),
    ], SCHEMAS["parcels"])
    bg = spark.createDataFrame([
        ("510131001001", "bg1", 2019, "pop_total", 100.0, None, None),
        ("510131001001", "bg1", 2019, "pop_white", 40.0, None, None),
        ("510131001002", "bg2", 2019, "pop_total", 50.0, None, None),
        *extra_facts,
    ], SCHEMAS["bg_facts"])
    tract = spark.createDataFrame([("51013100100", "t", 2019, "pop_hispanic_or_latino", 30.0, None, None)],
                                  SCHEMAS["tract_facts"])
    regions = spark.createDataFrame([(orders[0], "A", region_json(0, 10), 4326),
                                     (orders[1], "B", region_json(10, 20), 4326), *extra_regions],
                                    SCHEMAS["regions"])
    names = spark.createDataFrame([("r_a", "neighborhood", "A"), ("r_b", "neighborhood", "B")], SCHEMAS["region_names"])
    return parcels, bg, tract, regions, names


def run(spark, **kw):
    parcels, bg, tract, regions, names = frames(spark, **kw)
    est = D.build_estimate(parcels, bg, tract, regions, region_source="lonlat")
    out = D.region_demographics(est, names)
    return {(r.region_name, r.measure): r.value for r in out.where(F.col("year") == 2019).collect()}, out


def test_hand_computed_case(spark):
    got, out = run(spark)
    assert got[("A", "pop_total")] == pytest.approx(25)
    assert got[("B", "pop_total")] == pytest.approx(115)
    assert got[("A", "pop_white")] == pytest.approx(10)
    assert got[("B", "pop_white")] == pytest.approx(30)
    assert got[("A", "pop_hispanic_or_latino")] == pytest.approx(3)
    assert got[("B", "pop_hispanic_or_latino")] == pytest.approx(21)
    assert got[("A", "perc_white")] == pytest.approx(40)
    assert got[("B", "perc_white")] == pytest.approx(26.086957, rel=1e-6)
    assert got[("A", "perc_hispanic_or_latino")] == pytest.approx(12)
    assert got[("B", "perc_hispanic_or_latino")] == pytest.approx(18.260870, rel=1e-6)
    types = {(r.region_name, r.measure): (r.measure_type, r.geoid) for r in out.collect()}
    assert types[("A", "density")] == ("ratio", "r_a")
    assert types[("B", "pop_total")] == ("count", "r_b")
    assert sum(v for (n, m), v in got.items() if m == "pop_total") == pytest.approx(140)


def test_null_units_spoil_their_zones(spark):
    got, _ = run(spark, units={"p1": 1.0, "p2": 3.0, "p3": 4.0, "p4": None, "p5": 1.0})
    assert got[("B", "pop_white")] == pytest.approx(30)
    assert got[("B", "pop_total")] is None
    assert got[("A", "pop_total")] == pytest.approx(25)
    assert got[("A", "pop_hispanic_or_latino")] is None and got[("A", "perc_hispanic_or_latino")] is None


def test_present_null_fact_stays_null(spark):
    got, _ = run(spark, extra_facts=[("510131001002", "bg2", 2019, "pop_white", None, None, None)])
    assert got[("B", "pop_white")] is None


def test_layer_order_decides(spark):
    got, _ = run(spark, orders=(1, 0))
    assert got[("A", "pop_total")] == pytest.approx(100)
    assert got[("B", "pop_total")] == pytest.approx(40)


def test_region_without_parcels_gives_no_rows(spark):
    got, _ = run(spark, extra_regions=[(2, "C", region_json(100, 110), 4326)])
    assert not [k for k in got if k[0] == "C"]


def test_zero_unit_zone_gives_null(spark):
    got, _ = run(spark, units={"p1": 1.0, "p2": 3.0, "p3": 0.0, "p4": 0.0, "p5": 1.0})
    assert got[("B", "pop_total")] is None


def test_repeated_names_fail(spark):
    parcels, bg, tract, regions, names = frames(spark)
    names = names.unionByName(names.limit(1))
    est = D.build_estimate(parcels, bg, tract, regions, region_source="lonlat")
    with pytest.raises(ValueError):
        D.region_demographics(est, names)


@pytest.mark.parametrize("sf", ["sf0.001", "filled", "odd"])
def test_crosswalk_joined_to_facts_gives_the_region_sums(spark, sf):
    from dasymetry.functions.columns import strict_sum

    base = data_dir(sf)
    est = jobs.estimate(spark, base)
    via_crosswalk = (est.crosswalk.join(est.facts, ["level", "zone"], "inner")
                     .groupBy("region_name", "year", "measure")
                     .agg(strict_sum(F.col("weight") * F.col("value")).alias("value")).collect())
    sums = {(r.region_name, r.year, r.measure): r.value for r in jobs.sum_by_region(spark, base).collect()}
    assert multiset([tuple(r) for r in via_crosswalk], 9) == multiset(
        [(*k, v) for k, v in sums.items() if v is None or v != 0], 9)


@pytest.mark.parametrize("sf", ["sf0.001", "filled", "odd"])
def test_ratios_follow_from_the_sums(spark, sf):
    import math

    base = data_dir(sf)
    sums = {(r.region_name, r.year, r.measure): r.value for r in jobs.sum_by_region(spark, base).collect()}
    areas = {}
    for r in jobs.region_area(spark, base).collect():
        if r.region_name is not None:
            a = areas.get(r.region_name, 0.0)
            areas[r.region_name] = None if a is None or r.area_m2 is None else a + r.area_m2

    def div(a, b):
        return None if a is None or b is None or b == 0 else a / b

    want = {}
    for (name, year, m), v in sums.items():
        if m.startswith("pop_") and m != "pop_total" and (name, year, "pop_total") in sums:
            q = div(v, sums[(name, year, "pop_total")])
            want[(name, year, "perc_" + m[4:])] = None if q is None else q * 100
        if m == "pop_total":
            want[(name, year, "density")] = div(v, areas.get(name))
    got = {(r.region_name, r.year, r.measure): r.value for r in jobs.percent_of_total(spark, base).collect()}
    got.update({(r.region_name, r.year, r.measure): r.value for r in jobs.population_density(spark, base).collect()})
    assert set(got) == set(want)
    for k, v in want.items():
        assert (v is None and got[k] is None) or math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-15), k


def test_filled_tables_give_numbers(spark):
    rows = jobs.region_demographics_frame(spark, data_dir("filled")).collect()
    assert rows and sum(r.value is not None for r in rows) > 0.9 * len(rows)


def test_located_rows_agree_with_and_without_a_broadcast_layer(spark, monkeypatch):
    base = data_dir("sf0.001")
    found = [sorted(map(str, jobs.unassigned_parcels(spark, base).collect()))]
    counts = [sorted(map(tuple, jobs.approx_region_parcel_counts(spark, base).collect()))]
    monkeypatch.setattr(spatial, "MAX_BROADCAST_EDGES", 0)
    found.append(sorted(map(str, jobs.unassigned_parcels(spark, base).collect())))
    counts.append(sorted(map(tuple, jobs.approx_region_parcel_counts(spark, base).collect())))
    assert found[0] == found[1] != []
    assert counts[0] == counts[1] != []
