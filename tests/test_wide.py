"""Wide forms: the parcel pivot and its round trip, outlines joined back, and the neighbourhood profile."""

import math
from collections import Counter, defaultdict

import pytest

from dasymetry.config import DEFAULT_CONFIG
from dasymetry.operators import allocate
from dasymetry.plans import jobs
from tests.conftest import data_dir


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("sf, most", [("sf0.001", None), ("odd", None), ("filled", None), ("filled", 0)])
def test_pivot_equals_cell_sums_and_round_trips(spark, monkeypatch, sf, most):
    base = data_dir(sf)
    if most is not None:  # zones are joined by a shuffle, hot ones salted
        for bound in ("MAX_BROADCAST_ZONES", "MAX_BROADCAST_FACTS"):
            monkeypatch.setattr(allocate, bound, most)
        monkeypatch.setattr(allocate, "ZONE_ROWS_PER_TASK", 20)
    long = jobs.parcel_estimates_block_group(spark, base).collect()
    cells = defaultdict(list)
    for r in long:
        cells[(r.parcel_id, r.block_geoid, f"{r.measure}_{r.year}")].append(r.value)
    keys = [f"{m}_{y}" for m, ys in DEFAULT_CONFIG.bg_measures.items() for y in ys]
    wide = jobs.pivot_measures(spark, base).collect()
    assert len(wide) == len({(p, b) for p, b, _ in cells})
    for row in wide:
        for k in keys:
            vals = cells.get((row.parcel_id, row.block_geoid, k))
            want = 0.0 if vals is None else (None if any(v is None for v in vals) else sum(vals))
            assert _same(row[k], want), (row.parcel_id, k, row[k], want)
    back = jobs.unpivot_measures(spark, base).collect()
    assert len(back) == len(wide) * len(keys)
    by_key = {(r.parcel_id, r.block_geoid, f"{r.measure}_{r.year}"): r.value for r in back}
    for row in wide:
        for k in keys:
            assert _same(by_key[(row.parcel_id, row.block_geoid, k)], row[k])


def test_attach_geometry_is_an_id_join(spark):
    import pyarrow.parquet as pq

    base = data_dir("odd")
    shapes = {(r["parcel_id"], r["geom_wkt"]) for r in
              pq.read_table(f"{base}/parcels.parquet", columns=["parcel_id", "geom_wkt"]).to_pylist()}
    outlines = Counter(pid for pid, _ in shapes)
    wide_ids = Counter(r.parcel_id for r in jobs.pivot_measures(spark, base).select("parcel_id").collect())
    rows = jobs.attach_geometry(spark, base).collect()
    assert len(rows) == sum(n * outlines[pid] for pid, n in wide_ids.items())
    assert {(r.parcel_id, r.geom_wkt) for r in rows} == {(pid, wkt) for pid, wkt in shapes if pid in wide_ids}


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "filled"])
def test_profile_holds_the_long_estimate(spark, sf):
    base = data_dir(sf)
    long = {(r.region_name, f"{r.measure}_{r.year}"): r.value
            for r in jobs.region_demographics_frame(spark, base).collect()}
    wide = jobs.region_profile_wide(spark, base).collect()
    assert {r.region_name for r in wide} == {n for n, _ in long}
    cols = [c for c in wide[0].asDict() if c not in ("region_name", "area_m2")] if wide else []
    for row in wide:
        for c in cols:
            assert _same(row[c], long.get((row.region_name, c))), (row.region_name, c)
    assert {(n, k) for n, k in long} <= {(r.region_name, c) for r in wide for c in cols}
