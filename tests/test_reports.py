"""Parcel ingest and quality reports against plain Python counts over the same rows."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from dasymetry.plans import jobs
from tests.conftest import data_dir


def _parcels(sf):
    return pq.read_table(f"{data_dir(sf)}/parcels.parquet").to_pylist()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_units_quantiles_within_rank_error(spark, sf):
    per_county = defaultdict(list)
    for r in _parcels(sf):
        if r["block_geoid"] is not None and r["units"] is not None:
            per_county[r["block_geoid"][:5]].append(r["units"])
    got = {x.county: (x.p50, x.p90) for x in jobs.approx_units_quantiles(spark, data_dir(sf)).collect()}
    assert set(got) == set(per_county)
    for c, vals in per_county.items():
        n = len(vals)
        for q, v in zip((0.5, 0.9), got[c]):
            assert v in vals
            at_or_below = sum(1 for x in vals if x <= v) / n
            below = sum(1 for x in vals if x < v) / n
            assert below - 0.01 <= q <= at_or_below + 0.01, (c, q, v)
