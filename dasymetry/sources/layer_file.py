"""Boundary layers that arrive as one GeoJSON file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dasymetry.functions import geometry as G
from dasymetry.functions.projections import to_lonlat

FILE = ("type string, crs struct<properties:struct<name:string>>, features array<struct<properties:struct<region_name:string>, "
        "geometry:struct<type:string, coordinates:string>>>")


def read_layer_file(spark: SparkSession, path: str) -> DataFrame:
    """(region_ord, region_name, file_coords, coords) of a FeatureCollection's features, in file order from 0.

    `file_coords` are in the file's coordinate system, `coords` in longitude
    and latitude; both are NULL for a feature without a readable outline. The
    system is the one that the file's `crs` member names, longitude and latitude
    if there is none. Any other than those in `projections.SYSTEMS` fails.
    """
    files = spark.read.schema(FILE).option("multiLine", True).json(path)
    head = files.select("type", F.regexp_extract("crs.properties.name", r"(EPSG):.*?(\d+)$", 2).alias("code"), "crs.properties.name").first()
    if head is None or head["type"] != "FeatureCollection":
        raise ValueError(f"{path} is not a GeoJSON FeatureCollection")
    system = "EPSG:4326" if head["name"] is None or head["name"].endswith("CRS84") else f"EPSG:{head['code']}"
    features = files.select(F.posexplode("features").alias("region_ord", "feature")).select(
        F.col("region_ord").cast("long"), "feature.properties.region_name",
        G.polygon_coords(F.col("feature.geometry.type"), F.col("feature.geometry.coordinates")).alias("file_coords"))
    return features.withColumn("coords", to_lonlat(F.col("file_coords"), system))
