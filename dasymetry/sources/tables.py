"""Declared schemas of the input tables and how to read them.

Every job reads its inputs through `read_table`, with the schema declared
here rather than inferred, so ids with leading zeros stay text and a drifting
source fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "parcels": (
        "parcel_id string, block_geoid string, units double, land_use string, "
        "situs_address string, geom_wkt string, srid int, updated_at timestamp"
    ),
    "bg_facts": (
        "geoid string, region_name string, year int, measure string, value double, "
        "moe double, loaded_at timestamp"
    ),
    "tract_facts": (
        "geoid string, region_name string, year int, measure string, value double, "
        "moe double, loaded_at timestamp"
    ),
    "regions": "region_ord bigint, region_name string, geom_geojson string, srid int",
    "region_names": "geoid string, region_type string, region_name string",
    "file_uploads": (
        "upload_id bigint, dataset_doi string, file_name string, content binary, "
        "claimed_size bigint, claimed_md5 string, uploaded_at timestamp"
    ),
    "dataset_metadata": (
        "doc_id bigint, dataset_doi string, version int, json_text string, published_at timestamp"
    ),
}

# Long output of the neighbourhood estimate (and of the published CSV files).
OUTPUT_SCHEMA = (
    "geoid string, region_type string, region_name string, year int, measure string, "
    "value double, measure_type string"
)
OUTPUT_COLUMNS = ["geoid", "region_type", "region_name", "year", "measure", "value", "measure_type"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table in parallel with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def union_tables(tables: dict[str, DataFrame], source_col: str = "source") -> DataFrame:
    """Stack tables with the same columns by column name, keeping every row.

    `tables` maps a label to a DataFrame; the label goes into `source_col`.
    """
    labelled = [df.select(F.lit(label).alias(source_col), *df.columns) for label, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), labelled)
