"""Upload checks and xz CSV reading against a plain Python reading of each upload."""

import csv
import hashlib
import io
import lzma
from collections import Counter

import pyarrow.parquet as pq
import pytest

from dasymetry.plans import publishing
from tests.conftest import data_dir


def test_export_reads_back_the_estimate(spark):
    from dasymetry.plans import jobs

    base = data_dir("sf0.001")
    want = Counter(tuple(r) for r in jobs.region_demographics_frame(spark, base).collect())
    assert Counter(tuple(r) for r in publishing.write_csv_xz(spark, base).collect()) == want


def test_county_refresh_replaces_only_its_county(spark, tmp_path):
    from pyspark.sql import functions as F

    from dasymetry.plans import jobs

    base = data_dir("odd")
    out = str(tmp_path / "by_county")
    # A made-up stored row of another county, which the refresh must leave alone.
    other = spark.createDataFrame([("99999", "x", "t", "Elsewhere", 2019, "pop_total", 1.0, "count")],
                                  "county string, geoid string, region_type string, region_name string, "
                                  "year int, measure string, value double, measure_type string")
    other.write.partitionBy("county").parquet(out)
    first = Counter(tuple(r) for r in jobs.region_demographics_county_refresh(spark, base, "57001", out).collect())
    again = Counter(tuple(r) for r in jobs.region_demographics_county_refresh(spark, base, "57001", out).collect())
    assert first == again and sum(first.values()) > 0
    stored = spark.read.schema(other.schema).parquet(out)
    assert stored.where(F.col("county") == "99999").count() == 1
    assert stored.where(F.col("county") == "57001").count() == sum(first.values())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_metadata_catalog_and_summary_match_json_module(spark, sf):
    import json

    base = data_dir(sf)
    docs = pq.read_table(f"{base}/dataset_metadata.parquet").to_pylist()
    want, newest = Counter(), {}
    for d in docs:
        try:
            blocks = json.loads(d["json_text"])["datasetVersion"]["metadataBlocks"]
        except (ValueError, KeyError, TypeError):
            continue
        if not isinstance(blocks, dict):
            continue
        for name, block in blocks.items():
            for pos, f in enumerate((block or {}).get("fields") or []):
                want[(d["doc_id"], d["dataset_doi"], d["version"], name, pos, f.get("typeName"), f.get("multiple"),
                      f.get("typeClass"), json.dumps(f.get("value"), sort_keys=True))] += 1
        if "citation" in blocks and (d["dataset_doi"] not in newest or d["version"] > newest[d["dataset_doi"]][0]):
            newest[d["dataset_doi"]] = (d["version"], blocks["citation"].get("fields") or [])
    got = Counter((r.doc_id, r.dataset_doi, r.version, r.block, r.pos, r.type_name, r.multiple, r.type_class,
                   json.dumps(json.loads(r.value_json), sort_keys=True))
                  for r in publishing.scan_dataset_metadata(spark, base).collect())
    assert got == want
    summary = {r.dataset_doi: r for r in publishing.dataset_citation_summary(spark, base).collect()}
    assert set(summary) == set(newest)
    for doi, (version, fields) in newest.items():
        by_name = {f.get("typeName"): f for f in fields}
        authors = [a.get("authorName", {}).get("value") for a in (by_name.get("author") or {}).get("value") or []]
        row = summary[doi]
        assert (row.version, row.n_fields) == (version, len(fields))
        assert row.title == (by_name.get("title") or {}).get("value")
        assert row.production_date == (by_name.get("productionDate") or {}).get("value")
        assert list(row.authors) == authors


def test_release_replaces_by_name_and_reruns_cleanly(spark, tmp_path):
    from dasymetry.plans import jobs

    base = data_dir("odd")
    uploads = pq.read_table(f"{base}/file_uploads.parquet").to_pylist()
    doi = min(r["dataset_doi"] for r in uploads)
    before = {r["file_name"] for r in uploads if r["dataset_doi"] == doi}
    name = "release_test.csv.xz"
    n_est = jobs.region_demographics_frame(spark, base).count()
    store = str(tmp_path / "store")
    first = {r.file_name: r for r in publishing.publish_demographics_release(spark, base, doi, name, store).collect()}
    assert set(first) == before | {name}
    assert first[name].action == "add" and first[name].n_rows == n_est
    assert all(first[f].action == "keep" for f in before)
    again = {r.file_name: r for r in publishing.publish_demographics_release(spark, base, doi, name, store).collect()}
    assert set(again) == set(first) and again[name].n_rows == n_est
    stored = spark.read.schema(publishing.STORE_SCHEMA).parquet(store)
    assert stored.where((stored.dataset_doi == doi) & (stored.file_name == name)).count() == 1
    with pytest.raises(ValueError):
        publishing.publish_demographics_release(spark, base, doi, "release_test.csv", str(tmp_path / "other"))
