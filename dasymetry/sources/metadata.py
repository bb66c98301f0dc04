"""Dataset citation documents: a searchable field catalog and per-dataset summaries.

Each document is parsed once inside a task (`mapInPandas` with the standard
JSON parser) into a per-document row carrying its fields as an array; the
catalog explodes that array, the summary picks one document per dataset
with `max_by`, so no dataset's documents are ever gathered in one place.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELD_TYPE = ("struct<block:string, pos:int, type_name:string, multiple:boolean, type_class:string, "
              "value_json:string>")
DOC_SCHEMA = (
    "doc_id bigint, dataset_doi string, version int, readable boolean, title string, authors array<string>, "
    f"production_date string, n_fields int, citation_json string, fields array<{FIELD_TYPE}>"
)


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_document(text):
    """(readable, title, authors, production_date, n_fields, citation_json, fields) of one document."""
    try:
        doc = json.loads(text)
    except (TypeError, ValueError):
        return False, None, None, None, None, None, None
    blocks = {}
    if isinstance(doc, dict):
        dv = doc.get("datasetVersion")
        if isinstance(dv, dict) and isinstance(dv.get("metadataBlocks"), dict):
            blocks = dv["metadataBlocks"]
    fields, title, authors, prod, n_fields, citation = [], None, [], None, 0, None
    for name, block in blocks.items():
        entries = block.get("fields") if isinstance(block, dict) else None
        if not isinstance(entries, list):
            continue
        for pos, e in enumerate(entries):
            e = e if isinstance(e, dict) else {}
            fields.append({"block": name, "pos": pos, "type_name": _text(e.get("typeName")),
                           "multiple": e.get("multiple") if isinstance(e.get("multiple"), bool) else None,
                           "type_class": _text(e.get("typeClass")),
                           "value_json": json.dumps(e.get("value"), separators=(",", ":"), ensure_ascii=False)
                           if "value" in e else None})
        if name == "citation":
            citation = json.dumps(block, ensure_ascii=False)
            n_fields = len(entries)
            for e in entries:
                if not isinstance(e, dict):
                    continue
                if e.get("typeName") == "title" and title is None:
                    title = _text(e.get("value"))
                elif e.get("typeName") == "productionDate" and prod is None:
                    prod = _text(e.get("value"))
                elif e.get("typeName") == "author" and isinstance(e.get("value"), list):
                    for rec in e["value"]:
                        an = rec.get("authorName") if isinstance(rec, dict) else None
                        if isinstance(an, dict) and an.get("value") is not None:
                            authors.append(_text(an["value"]))
    return True, title, authors, prod, n_fields, citation, fields


def _parse_batches(batches):
    for pdf in batches:
        out = []
        for doc_id, doi, version, text in zip(pdf["doc_id"].tolist(), pdf["dataset_doi"].tolist(),
                                              pdf["version"].tolist(), pdf["json_text"].tolist()):
            out.append((doc_id, doi, version, *parse_document(text)))
        yield pd.DataFrame(out, columns=["doc_id", "dataset_doi", "version", "readable", "title", "authors",
                                         "production_date", "n_fields", "citation_json", "fields"])


def parse_documents(docs: DataFrame) -> DataFrame:
    """One row per citation document with its parse result and fields."""
    from dasymetry.session import ship_package

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "dataset_doi", "version", "json_text").mapInPandas(_parse_batches, DOC_SCHEMA)


def scan_dataset_metadata(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(catalog, quarantine): one row per document, block and field entry; unparsable documents apart."""
    parsed = parse_documents(docs)
    catalog = (parsed.where("readable").select("doc_id", "dataset_doi", "version", F.explode("fields").alias("f"))
               .select("doc_id", "dataset_doi", "version", "f.block", "f.pos", "f.type_name", "f.multiple",
                       "f.type_class", "f.value_json"))
    quarantine = parsed.where(~F.col("readable")).select("doc_id", "dataset_doi", F.lit("invalid_json").alias("reason"))
    return catalog, quarantine


def latest_readable(parsed: DataFrame) -> DataFrame:
    """The readable document with the highest version of each dataset."""
    cols = ["doc_id", "version", "title", "authors", "production_date", "n_fields", "citation_json"]
    return (parsed.where("readable").groupBy("dataset_doi")
            .agg(F.max_by(F.struct(*cols), F.struct("version", "doc_id")).alias("d"))
            .select("dataset_doi", *[F.col("d." + c).alias(c) for c in cols]))


def dataset_citation_summary(docs: DataFrame) -> DataFrame:
    return latest_readable(parse_documents(docs)).select(
        "dataset_doi", "version", "title", "authors", "production_date", "n_fields")
