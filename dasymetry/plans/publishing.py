"""Publishing jobs: list, check, read, export and publish the estimate files.

Each job takes a session and the folder of input tables. The published-file
store is a Parquet table partitioned by dataset and file name, so replacing
one file is a dynamic partition overwrite that leaves every other file as it
is, and a rerun rewrites the same partition instead of adding a copy.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dasymetry.plans import jobs
from dasymetry.session import job_dir, ship_package
from dasymetry.sources import csv_xz, sinks
from dasymetry.sources import metadata as M
from dasymetry.sources import uploads as U
from dasymetry.sources.tables import read_table, union_tables

STORE_SCHEMA = "upload_id bigint, content binary, dataset_doi string, file_name string"
DEFAULT_RELEASE_NAME = "57001_civic_ca_2013_2019_demographics.csv.xz"


def _uploads(spark, base):
    return read_table(spark, base, "file_uploads")


def derive_file_names(spark: SparkSession, base: str) -> DataFrame:
    return U.derive_file_names(_uploads(spark, base))


def list_data_files(spark: SparkSession, base: str) -> DataFrame:
    return U.list_data_files(_uploads(spark, base))


def upload_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    return U.upload_integrity_check(_uploads(spark, base))


def scan_csv_xz(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed rows of every readable upload; unreadable uploads are stored in a quarantine table."""
    rows, quarantine = U.scan_csv_xz(_uploads(spark, base))
    sinks.save(quarantine, f"{out or job_dir(spark, 'csv_xz_scan')}/quarantine", "overwrite")
    return rows


def published_rows_current(spark: SparkSession, base: str) -> DataFrame:
    return U.published_rows_current(_uploads(spark, base))


def _file_name(uploads: DataFrame, dataset_doi: str | None, file_name: str | None) -> tuple[str, str]:
    """The named file, or without a name the first current file that can be read."""
    if dataset_doi is not None and file_name is not None:
        return dataset_doi, file_name
    first = U.first_readable_file(uploads)
    if first is None:
        raise FileNotFoundError("no current file can be read")
    return first


def dataset_citation(spark: SparkSession, base: str, dataset_doi: str) -> str | None:
    """The citation of a dataset as JSON, from its highest version that can be read; None if it has none."""
    documents = read_table(spark, base, "dataset_metadata").where(F.col("dataset_doi") == dataset_doi)
    latest = M.latest_readable(M.parse_documents(documents)).select("citation_json").first()
    return latest and latest["citation_json"]


def get_data_file(spark: SparkSession, base: str, dataset_doi: str | None = None, file_name: str | None = None,
                  out: str | None = None) -> DataFrame:
    """Typed rows of one published file; the citation of its dataset is stored beside them as JSON.

    Without a name, the first current file that can be read is fetched. The
    citation goes to `<out>/citation`, by default in a new folder of the job.
    `data_file_with_citation` returns it instead.
    """
    rows, citation = data_file_with_citation(spark, base, dataset_doi, file_name)
    found = [] if citation is None else [(citation,)]
    spark.createDataFrame(found, "citation_json string").coalesce(1).write.text(f"{out or job_dir(spark, 'data_file')}/citation")
    return rows


def data_file_with_citation(spark: SparkSession, base: str, dataset_doi: str | None = None,
                            file_name: str | None = None) -> tuple[DataFrame, str | None]:
    """Typed rows of one published file, and the citation of its dataset as JSON (None if there is none)."""
    uploads = _uploads(spark, base)
    dataset_doi, file_name = _file_name(uploads, dataset_doi, file_name)
    return U.data_file(uploads, dataset_doi, file_name), dataset_citation(spark, base, dataset_doi)


def published_file_changes(spark: SparkSession, base: str) -> DataFrame:
    """Records added to, removed from or altered in each published file since its previous upload."""
    up = U.distinct_uploads(_uploads(spark, base))
    parsed = sinks.save_and_read(csv_xz.parse_files(up), job_dir(spark, "parsed_uploads"))
    return U.published_file_changes(up, parsed)


def release_manifest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The manifest of current files; also written as one JSON document per dataset."""
    manifest = U.release_manifest(_uploads(spark, base))
    U.manifest_documents(manifest).write.mode("overwrite").json(f"{out or job_dir(spark, 'manifest')}")
    return manifest


def _published_files(spark: SparkSession, store: str, first: DataFrame, uploads: DataFrame) -> DataFrame:
    """The store of published files; a new or empty one starts with the files of `first`."""
    stored = sinks.read_if_exists(spark, store, STORE_SCHEMA)
    if stored is None or stored.isEmpty():
        sinks.overwrite_partitions(U.store_rows(first, uploads), store, ["dataset_doi", "file_name"])
        stored = spark.read.schema(STORE_SCHEMA).parquet(store)
    return stored


def publish_upsert(spark: SparkSession, base: str, cutoff: str = "2019-01-01T00:00:00Z",
                   store: str | None = None) -> DataFrame:
    """Apply the uploads from `cutoff` on to the files published before it, replacing by name.

    A new `store` starts with the files published before `cutoff`; in an
    existing one only the named files are replaced.
    """
    up = _uploads(spark, base)
    actions, existing, incoming = U.publish_upsert(up, cutoff)
    store = store or job_dir(spark, "published_store")
    _published_files(spark, store, existing, up)
    sinks.overwrite_partitions(U.store_rows(incoming, up), store, ["dataset_doi", "file_name"])
    return actions


def scan_dataset_metadata(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    catalog, quarantine = M.scan_dataset_metadata(read_table(spark, base, "dataset_metadata"))
    sinks.save(quarantine, f"{out or job_dir(spark, 'metadata_scan')}/quarantine", "overwrite")
    return catalog


def dataset_citation_summary(spark: SparkSession, base: str) -> DataFrame:
    return M.dataset_citation_summary(read_table(spark, base, "dataset_metadata"))


def write_csv_xz(spark: SparkSession, base: str, out: str | None = None, files: int = 4) -> DataFrame:
    """Export the estimate as xz CSV files and return the rows read back from them."""
    out = out or job_dir(spark, "csv_xz_export")
    rows = jobs.region_demographics_frame(spark, base).repartition(files)
    csv_xz.write_csv_xz(rows, out, stem="region_demographics")
    return csv_xz.read_csv_xz_files(spark, out)


# ------------------------------------------------------------------ export

def path_name(name: str) -> str:
    """A dataset or file name as one path component; different names stay different."""
    return quote(name, safe=" ")


def _export_batches(out_dir: str):
    def run(batches):
        fs, root = csv_xz._fs(out_dir)
        for pdf in batches:
            out = []
            for doi, name, csv_name, meta_name, content, citation in zip(
                    pdf["dataset_doi"], pdf["file_name"], pdf["csv_name"], pdf["metadata_name"],
                    pdf["content"], pdf["citation_json"]):
                if not isinstance(name, str) or not name.endswith(U.SUFFIX):
                    out.append((doi, name, csv_name, meta_name, "rejected_name", None))
                    continue
                _, reason, recs = csv_xz.parse_release_file(content)
                if reason is not None:
                    out.append((doi, name, csv_name, meta_name, "unreadable", None))
                    continue
                folder = f"{root}/{path_name(doi)}"
                fs.create_dir(folder, recursive=True)
                for target, payload in ((csv_name, csv_xz.format_csv(recs)),
                                        (meta_name, citation if isinstance(citation, str) else "null")):
                    target = path_name(target)
                    tmp = f"{folder}/.{target}.{uuid.uuid4().hex}.tmp"
                    with fs.open_output_stream(tmp) as f:
                        f.write(payload.encode("utf-8"))
                    fs.move(tmp, f"{folder}/{target}")
                out.append((doi, name, csv_name, meta_name, "ok", len(recs)))
            yield pd.DataFrame(out, columns=["dataset_doi", "file_name", "csv_name", "metadata_name", "status", "n_rows"])
    return run


def export_csv_bundle(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Unpack every current file to `<stem>.csv` plus `<stem>_metadata.json` (its dataset's citation block).

    Names not ending in '.csv.xz' are rejected, so a metadata file can never
    take a data file's name.
    """
    up = _uploads(spark, base)
    out = out or job_dir(spark, "csv_bundle")
    current = U.list_data_files(up).select("dataset_doi", "file_name", "upload_id")
    names = U.derive_file_names(up).select("file_name", "csv_name", "metadata_name")
    citation = M.latest_readable(M.parse_documents(read_table(spark, base, "dataset_metadata"))).select(
        "dataset_doi", "citation_json")
    content = U.distinct_uploads(up).select("upload_id", "content")
    work = (current.join(names, "file_name", "left").join(citation, "dataset_doi", "left")
            .join(content, "upload_id", "inner")
            .select("dataset_doi", "file_name", "csv_name", "metadata_name", "content", "citation_json"))
    ship_package(spark)
    schema = ("dataset_doi string, file_name string, csv_name string, metadata_name string, status string, "
              "n_rows bigint")
    result = work.mapInPandas(_export_batches(out), schema)
    return sinks.save_and_read(result, f"{out}/_status", "overwrite")


# ------------------------------------------------------------------ release

def publish_demographics_release(spark: SparkSession, base: str, dataset_doi: str | None = None,
                                 file_name: str = DEFAULT_RELEASE_NAME, store: str | None = None) -> DataFrame:
    """Publish the estimate as one xz CSV file of a dataset, replacing the file of the same name.

    Steps: stack the result tables by column name; write the xz file
    completely (staged, then committed); put its bytes into the store with a
    dynamic partition overwrite of that one name; rewrite the manifest.
    A `store` that exists keeps all its other files, so pass the same one to
    every release. A new store starts with the current uploads.
    """
    if not file_name.endswith(U.SUFFIX):
        raise ValueError(f"release file name must end in {U.SUFFIX}: {file_name!r}")
    up = _uploads(spark, base)
    if dataset_doi is None:
        dataset_doi = up.agg(F.min("dataset_doi")).first()[0]
    run = job_dir(spark, "release")
    store = store or f"{run}/store"
    rows = union_tables({"region_demographics": jobs.region_demographics_frame(spark, base)}).drop("source")
    stem = file_name[: -len(U.SUFFIX)]
    csv_xz.write_csv_xz(rows, f"{run}/file", stem=stem, single_file=True)
    new_file = (spark.read.format("binaryFile").load(f"{run}/file/{stem}{U.SUFFIX}")
                .select(F.lit(-1).cast("bigint").alias("upload_id"), "content",
                        F.lit(dataset_doi).alias("dataset_doi"), F.lit(file_name).alias("file_name")))
    # Names are written down before the store changes.
    before = _published_files(spark, store, U.list_data_files(up), up).where(
        F.col("dataset_doi") == dataset_doi).select("file_name").distinct().checkpoint()
    sinks.overwrite_partitions(new_file, store, ["dataset_doi", "file_name"])
    stored = spark.read.schema(STORE_SCHEMA).parquet(store)
    manifest_rows = stored.select("dataset_doi", "file_name", "content")
    files = stored.where(F.col("dataset_doi") == dataset_doi)
    parsed = csv_xz.parse_files(files.select(F.xxhash64("file_name").alias("upload_id"), "content")).select(
        F.col("upload_id").alias("h"), "n_rows", "variables")
    had = before.withColumn("_was", F.lit(True))
    result = (files.select("dataset_doi", "file_name", F.length("content").cast("bigint").alias("size"),
                           F.md5("content").alias("md5"), F.xxhash64("file_name").alias("h"))
              .join(parsed, "h", "left").join(had, "file_name", "left")
              .select("dataset_doi", "file_name",
                      F.when(F.col("file_name") != file_name, "keep")
                      .when(F.col("_was").isNotNull(), "update").otherwise("add").alias("action"),
                      "n_rows", "size", "md5"))
    manifest = (manifest_rows.select("dataset_doi", F.regexp_replace("file_name", r"\.csv\.xz$", "").alias("name"),
                                     F.col("file_name").alias("file"), F.length("content").cast("bigint").alias("size"),
                                     F.md5("content").alias("md5"),
                                     F.xxhash64("dataset_doi", "file_name").alias("upload_id"), "content"))
    variables = csv_xz.parse_files(manifest.select("upload_id", "content")).select("upload_id", "variables")
    U.manifest_documents(manifest.drop("content").join(variables, "upload_id", "left")).write.mode(
        "overwrite").json(f"{run}/manifest")
    return sinks.save_and_read(result, f"{run}/result", "overwrite")

