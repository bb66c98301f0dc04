"""Causes of missing estimates, margins of error, coordinate systems and outlines, against plain Python."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from dasymetry.plans import jobs
from dasymetry.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_every_missing_estimate_has_a_cause(spark, sf, tmp_path):
    base = data_dir(sf)
    causes = jobs.missing_estimate_causes(spark, base, str(tmp_path / "repair")).collect()
    missing = jobs.sum_by_region(spark, base).where("value is null").collect()
    assert {(r.region_name, r.year, r.measure) for r in missing} == {(r.region_name, r.year, r.measure) for r in causes}
    assert causes and all(r.n_zones_null_units + r.n_zones_zero_units + r.n_null_facts >= 1 for r in causes)

    units, facts = defaultdict(list), defaultdict(list)
    for p in pq.read_table(f"{base}/parcels.parquet").to_pylist():
        for n in (11, 12):
            if len(p["block_geoid"] or "") >= n:
                units[p["block_geoid"][:n]].append(p["units"])
    for table in ("bg_facts", "tract_facts"):
        for f in pq.read_table(f"{base}/{table}.parquet").to_pylist():
            facts[table[:2], f["geoid"], f["year"], f["measure"]].append(f["value"])
    zones = defaultdict(list)
    for r in jobs.region_zone_crosswalk(spark, base).collect():
        zones[r.region_name].append((r.level, r.zone))
    for r in causes[:200]:
        level = "tract" if r.measure == "pop_hispanic_or_latino" else "bg"
        found = [(units[z], facts[at[:2], z, r.year, r.measure]) for at, z in zones[r.region_name]
                 if at == level and (at[:2], z, r.year, r.measure) in facts]
        assert r.n_zones == len(found)
        assert r.n_null_unit_rows == sum(u.count(None) for u, _ in found)
        assert r.n_null_facts == sum(f.count(None) for _, f in found)
        assert r.n_zones_null_units == sum(None in u for u, _ in found)
    assert spark.read.parquet(str(tmp_path / "repair/parcels")).where("units is null").count()


def test_margins_of_error_use_what_is_known(spark):
    # Without repeats and gaps the counts are those of the estimate over latest facts.
    from dasymetry.plans import demographics as D
    from dasymetry.sources.facts import latest_facts

    base = data_dir("filled")
    tables = [read_table(spark, base, name) for name in ("parcels", "bg_facts", "tract_facts", "regions")]
    latest = D.build_estimate(tables[0], latest_facts(tables[1]), latest_facts(tables[2]), tables[3])
    want = {(r.region_name, r.year, r.measure): r.value for r in latest.sums.collect() if r.value}
    facts = {(r.geoid, r.year, r.measure): r.moe
             for t in tables[1:3] for r in latest_facts(t).collect()}
    shares = defaultdict(list)
    for r in latest.crosswalk.collect():
        shares[r.region_name, r.level].append((r.zone, r.weight))
    got = {(r.region_name, r.year, r.measure): r for r in jobs.region_estimates_moe(spark, base).collect()}
    assert want and set(want) <= set(got)
    for (name, year, measure), value in want.items():
        row = got[name, year, measure]
        assert math.isclose(row.value, value, rel_tol=1e-9)
        level = "tract" if measure == "pop_hispanic_or_latino" else "bg"
        terms = [w * facts[z, year, measure] for z, w in shares[name, level]
                 if w is not None and facts.get((z, year, measure)) is not None]
        assert (row.moe is None) == (not terms)
        assert not terms or math.isclose(row.moe, math.sqrt(sum(t * t for t in terms)), rel_tol=1e-9, abs_tol=1e-12)


def test_foreign_coordinate_systems_are_reported_and_kept_out(spark, tmp_path):
    base = str(tmp_path)
    parcels = read_table(spark, data_dir("sf0.001"), "parcels").limit(50)
    regions = read_table(spark, data_dir("sf0.001"), "regions")
    # A made-up parcel in Web Mercator metres.
    metres = parcels.limit(1).withColumns({"srid": F.lit(3857), "geom_wkt": F.lit("POINT (-8580000 4700000)")})
    parcels.unionByName(metres).write.parquet(f"{base}/parcels.parquet")
    regions.write.parquet(f"{base}/regions.parquet")
    got = {(r.source, r.srid): (r.expected, r.n_rows, r.n_out_of_range)
           for r in jobs.spatial_reference_check(spark, base).collect()}
    assert got == {("parcels", 4326): (True, 50, 0), ("parcels", 3857): (False, 1, 1),
                   ("regions", 3857): (True, regions.count(), 0)}
    assert jobs.scan_spatial_table(spark, base, f"{base}/out").count() == 50
    assert spark.read.parquet(f"{base}/out/quarantine").count() == 1
    regions.withColumn("srid", F.lit(4326)).write.mode("overwrite").parquet(f"{base}/regions.parquet")
    with pytest.raises(ValueError, match="srid"):
        jobs.spatial_join_intersects(spark, base)
