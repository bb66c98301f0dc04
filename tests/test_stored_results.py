"""Stored results across reruns, single published files and their changes."""

import json
import lzma
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dasymetry.plans import jobs, publishing
from dasymetry.sources import sinks
from dasymetry.sources.tables import SCHEMAS
from tests.compare import multiset
from tests.conftest import data_dir


def test_save_modes_and_earlier_results(spark, tmp_path):
    path = str(tmp_path / "table")
    first = sinks.save_version(spark.range(3), path)
    with pytest.raises(FileExistsError):
        sinks.save_version(spark.range(3), path)
    second = sinks.save_version(spark.range(5), path, "overwrite")
    third = sinks.save_version(spark.range(5), path, "append")
    assert (first.count(), second.count(), third.count()) == (3, 5, 10)
    # A run that fails halfway leaves the table as it was.
    with pytest.raises(Exception, match="made-up failure"):
        sinks.save_version(spark.range(2).selectExpr("if(id > 0, raise_error('made-up failure'), id) AS id"), path, "overwrite")
    assert sinks.read_version(spark, path, "id long").count() == 10


def test_writers_at_the_same_time_lose_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    writers = 4
    together, add = Barrier(writers), sinks._add_change

    def add_together(*change):
        together.wait(60)  # every writer has read the same number by now
        add(*change)

    monkeypatch.setattr(sinks, "_add_change", add_together)

    def all_at_once(mode):
        def run(k):
            try:
                return sinks.save_version(spark.range(10 * k, 10 * k + 10), path, mode)
            except FileExistsError:
                return None
        with ThreadPoolExecutor(writers) as pool:
            return list(pool.map(run, range(writers)))

    created = all_at_once("error")
    rows = {r["id"] for r in sinks.read_version(spark, path, "id long").collect()}
    assert len(rows) == 10 and sum(t is not None for t in created) >= 1
    all_at_once("append")
    assert sinks.read_version(spark, path, "id long").count() == 10 + 10 * writers


def test_a_county_without_rows_becomes_empty(spark, tmp_path):
    out = str(tmp_path / "counties")
    base = data_dir("filled")
    rows = jobs.region_demographics_county_refresh(spark, base, out=out)
    county = rows.first()["county"]
    n = rows.count()
    empty = tmp_path / "empty"
    for table in ("parcels", "bg_facts", "tract_facts", "regions", "region_names"):
        df = spark.read.schema(SCHEMAS[table]).parquet(f"{base}/{table}.parquet")
        df.where("false" if table == "parcels" else "true").write.parquet(f"{empty}/{table}.parquet")
    assert jobs.region_demographics_county_refresh(spark, str(empty), county, out).count() == 0
    assert rows.count() == n > 0


def test_releases_share_one_store(spark, tmp_path):
    base, store = data_dir("sf0.001"), str(tmp_path / "store")

    def publish(name):
        return {r.file_name: r.action for r in publishing.publish_demographics_release(
            spark, base, "doi:made/up", name, store).collect()}

    assert publish("a.csv.xz") == {"a.csv.xz": "add"}
    assert publish("b.csv.xz") == {"a.csv.xz": "keep", "b.csv.xz": "add"}
    assert publish("a.csv.xz") == {"a.csv.xz": "update", "b.csv.xz": "keep"}


def newest_citation(base, dataset_doi):
    """Citation block of the dataset's highest version whose document can be read."""
    found = {}
    for d in pq.read_table(f"{base}/dataset_metadata.parquet").to_pylist():
        if d["dataset_doi"] == dataset_doi:
            try:
                found[d["version"]] = json.loads(d["json_text"])["datasetVersion"]["metadataBlocks"].get("citation")
            except (ValueError, KeyError, TypeError, AttributeError):
                continue
    return found[max(found)] if found else None


def test_every_dataset_gives_its_own_citation(spark):
    base = data_dir("sf0.001")
    datasets = {d["dataset_doi"] for d in pq.read_table(f"{base}/dataset_metadata.parquet").to_pylist()}
    for dataset in sorted(datasets)[:5]:
        citation = publishing.dataset_citation(spark, base, dataset)
        assert (citation and json.loads(citation)) == newest_citation(base, dataset)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_one_published_file_by_name(spark, sf, tmp_path):
    base = data_dir(sf)
    rows = publishing.get_data_file(spark, base, out=str(tmp_path / "out"))
    first = rows.first()
    every = publishing.published_rows_current(spark, base).where(
        (F.col("dataset_doi") == first["dataset_doi"]) & (F.col("file_name") == first["file_name"]))
    assert multiset([tuple(r) for r in rows.collect()]) == multiset([tuple(r) for r in every.select(*rows.columns).collect()])
    wanted = newest_citation(base, first["dataset_doi"])
    _, citation = publishing.data_file_with_citation(spark, base, first["dataset_doi"], first["file_name"])
    assert (citation and json.loads(citation)) == wanted
    assert [json.loads(r["value"]) for r in spark.read.text(str(tmp_path / "out/citation")).collect()] == [wanted] * (wanted is not None)
    with pytest.raises(FileNotFoundError):
        publishing.get_data_file(spark, base, first["dataset_doi"], "no such file.csv.xz")
