"""Runnable jobs: each takes a Spark session and the folder holding the input
tables (`<base>/<table>.parquet`) and returns a DataFrame.

Jobs that store results write them under the session's shared folder
(`spark.checkpoint.dir`) unless an output path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dasymetry.config import DEFAULT_CONFIG, MeasureConfig
from dasymetry.functions.columns import split_measure, split_year
from dasymetry.functions import geometry as G
from dasymetry.functions.udfs import parcel_outline
from dasymetry.operators import allocate as A
from dasymetry.operators import indicators as I
from dasymetry.operators import reshape as R
from dasymetry.operators import spatial as SP
from dasymetry.plans import demographics as D
from dasymetry.plans import gaps
from dasymetry.plans import reports as RP
from dasymetry.session import job_dir, shared_dir, spread_over_cores
from dasymetry.sources import facts as FA
from dasymetry.sources import sinks
from dasymetry.sources.layer_file import read_layer_file
from dasymetry.sources.tables import read_table, union_tables as _union


def _t(spark, base, name):
    return read_table(spark, base, name)


def estimate(spark: SparkSession, base: str, config: MeasureConfig = DEFAULT_CONFIG) -> D.Estimate:
    return D.build_estimate(SP.without_foreign_outlines(_t(spark, base, "parcels")), _t(spark, base, "bg_facts"),
                            _t(spark, base, "tract_facts"), SP.check_region_reference(_t(spark, base, "regions")),
                            config)


# ------------------------------------------------------------------ sources

def scan_table(spark: SparkSession, base: str) -> DataFrame:
    """Every row of the block-group facts, read in parallel with the declared schema."""
    return _t(spark, base, "bg_facts")


def union_tables(spark: SparkSession, base: str) -> DataFrame:
    """Block-group and tract facts stacked by column name, labelled with their table."""
    return _union({"bg_facts": _t(spark, base, "bg_facts"), "tract_facts": _t(spark, base, "tract_facts")})


def project_rename(spark: SparkSession, base: str) -> DataFrame:
    return FA.project_rename(_t(spark, base, "tract_facts"))


def filter_facts(spark: SparkSession, base: str) -> DataFrame:
    return FA.filter_facts(_t(spark, base, "bg_facts"), "bg")


def load_census_facts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Selected facts of both levels stored as a table, bad-length ids quarantined beside it."""
    kept, quarantined = FA.load_census_facts(_t(spark, base, "bg_facts"), _t(spark, base, "tract_facts"))
    out = out or job_dir(spark, "census_facts")
    sinks.save(quarantined, f"{out}/quarantine", "overwrite")
    return sinks.save_and_read(kept, f"{out}/facts", "overwrite")


def fact_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return RP.fact_quality_report(_t(spark, base, "bg_facts"), _t(spark, base, "tract_facts"))


def tract_blockgroup_consistency(spark: SparkSession, base: str) -> DataFrame:
    return RP.tract_blockgroup_consistency(_t(spark, base, "bg_facts"), _t(spark, base, "tract_facts"))


def split_measure_year(spark: SparkSession, base: str) -> DataFrame:
    """Split `<measure>_<year>` names made from every (measure, year) of both fact tables."""
    pairs = (_t(spark, base, "bg_facts").select("measure", "year")
             .unionByName(_t(spark, base, "tract_facts").select("measure", "year")))
    names = pairs.select(F.concat_ws("_", "measure", F.col("year").cast("string")).alias("name")).distinct()
    return names.select("name", split_measure(F.col("name")).alias("measure"), split_year(F.col("name")).alias("year"))


def measure_labels(spark: SparkSession, base: str, config: MeasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """'count' or 'ratio' for every output measure of the configuration, and whether the facts hold its source.

    A measure that the facts lack keeps its label; `in_facts` tells it apart.
    """
    facts = (_t(spark, base, "bg_facts").select("measure")
             .unionByName(_t(spark, base, "tract_facts").select("measure")).distinct())
    labels = []
    for source in config.count_measures():
        labels.append((source, source, "count"))
        if source == "pop_total":
            labels.append((source, "density", "ratio"))
        elif source.startswith("pop_"):
            labels.append((source, f"perc_{source.removeprefix('pop_')}", "ratio"))
    rows = spark.createDataFrame(labels, "source string, measure string, measure_type string")
    return (rows.join(facts.select(F.col("measure").alias("found")), F.col("source") == F.col("found"), "left")
            .select("measure", "measure_type", F.col("found").isNotNull().alias("in_facts")))


def label_measure_type(spark: SparkSession, base: str, config: MeasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """'count' or 'ratio' for every output measure of the configuration."""
    return measure_labels(spark, base, config).select("measure", "measure_type")


# ------------------------------------------------------------------ parcels

def filter_valid_geoid(spark: SparkSession, base: str, n: int = 12) -> DataFrame:
    return A.filter_valid_geoid(_t(spark, base, "parcels"), n)


def geoid_prefix(spark: SparkSession, base: str) -> DataFrame:
    return A.geoid_prefix(_t(spark, base, "parcels"))


def zone_unit_totals(spark: SparkSession, base: str) -> DataFrame:
    return A.zone_unit_totals(_t(spark, base, "parcels"))


def join_zone_totals(spark: SparkSession, base: str, n: int = 12) -> DataFrame:
    return A.join_zone_totals(_t(spark, base, "parcels"), n)


def unit_share(spark: SparkSession, base: str) -> DataFrame:
    return A.unit_share(_t(spark, base, "parcels"))


def join_zone_facts(spark: SparkSession, base: str) -> DataFrame:
    return A.join_zone_facts(_t(spark, base, "parcels"), _t(spark, base, "bg_facts"), "bg")


def apportion_value(spark: SparkSession, base: str) -> DataFrame:
    return A.apportion_value(join_zone_facts(spark, base))


def parcel_estimates_block_group(spark: SparkSession, base: str) -> DataFrame:
    return A.parcel_estimates(_t(spark, base, "parcels"), _t(spark, base, "bg_facts"), "bg")


def parcel_estimates_tract(spark: SparkSession, base: str) -> DataFrame:
    return A.parcel_estimates(_t(spark, base, "parcels"), _t(spark, base, "tract_facts"), "tract")


def combine_levels(spark: SparkSession, base: str) -> DataFrame:
    return A.combine_levels(_t(spark, base, "parcels"), _t(spark, base, "bg_facts"), _t(spark, base, "tract_facts"))


def pivot_measures(spark: SparkSession, base: str) -> DataFrame:
    """Block-group parcel estimates as one row per parcel and block, one `<measure>_<year>` column per cell."""
    return A.pivot_measures(_t(spark, base, "parcels"), _t(spark, base, "bg_facts"))


def attach_geometry(spark: SparkSession, base: str) -> DataFrame:
    """Wide block-group parcel estimates with each parcel's distinct outlines joined back on the parcel id."""
    parcels = _t(spark, base, "parcels")
    return R.attach_geometry(pivot_measures(spark, base), R.distinct_geometry(parcels))


def unpivot_measures(spark: SparkSession, base: str) -> DataFrame:
    return R.unpivot_measures(pivot_measures(spark, base))


def distinct_geometry(spark: SparkSession, base: str) -> DataFrame:
    return R.distinct_geometry(_t(spark, base, "parcels"))


def ingest_parcels(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed parcels with their coordinates, geometry facts and a problem label; valid rows and
    the quarantine are stored as two tables, and the row counts are logged."""
    typed = R.classify_parcels(_t(spark, base, "parcels")).withColumn(
        "coords", parcel_outline(F.col("geom_wkt"))["coords"])
    out = out or job_dir(spark, "parcels")
    stored = sinks.save_and_read(typed, f"{out}/all", "overwrite")
    sinks.save(stored.where("valid"), f"{out}/parcels", "overwrite")
    sinks.save(stored.where(~F.col("valid")), f"{out}/quarantine", "overwrite")
    counts = stored.agg(F.count(F.lit(1)).alias("read"), F.sum(F.col("valid").cast("long")).alias("kept")).first()
    sinks.log(spark, f"parcels read={counts['read']} kept={counts['kept']} "
                     f"quarantined={counts['read'] - (counts['kept'] or 0)}")
    return stored.select("parcel_id", "block_geoid", "units", "geom_kind", "n_parts", "n_vertices", "valid", "problem")


def scan_spatial_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Parcels with their outlines as coordinates, stored so that later jobs need not read text again.

    Parcels in another coordinate system than longitude and latitude are stored apart.
    """
    parcels = _t(spark, base, "parcels")
    here = F.col("srid").eqNullSafe(F.lit(SP.PARCEL_SRID))
    table = spread_over_cores(parcels.where(here).select("parcel_id", "block_geoid", "units", "srid", "geom_wkt")).withColumn(
        "outline", parcel_outline(F.col("geom_wkt"))).select(
        "parcel_id", "block_geoid", "units", "srid", F.col("outline.kind").alias("geom_kind"), "outline.coords")
    out = out or job_dir(spark, "spatial_parcels")
    sinks.save(parcels.where(~here), f"{out}/quarantine", "overwrite")
    return sinks.save_and_read(table, f"{out}/parcels", "overwrite")


def spatial_reference_check(spark: SparkSession, base: str) -> DataFrame:
    return RP.spatial_reference_check(_t(spark, base, "parcels"), _t(spark, base, "regions"))


def parcel_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return RP.parcel_quality_report(_t(spark, base, "parcels"))


def approx_units_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return RP.approx_units_quantiles(_t(spark, base, "parcels"))


# ------------------------------------------------------------------ regions

def drop_reorder(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "regions").select("region_name", "region_ord")


def reproject_layer(spark: SparkSession, base: str) -> DataFrame:
    return R.layer_vertices(SP.region_layer(_t(spark, base, "regions")))


def ingest_boundary_layer(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The layer in lon/lat with geometry counts and box; rejects repeated layer positions and
    stores the converted layer with its geometry."""
    layer = SP.region_layer(_t(spark, base, "regions"))
    SP.check_unique_order(SP.layer_stats(layer))
    out = out or job_dir(spark, "boundary_layer")
    stored = sinks.save_and_read(layer.drop("coords_json"), out, "overwrite")
    return stored.select("region_ord", "region_name", "geom_kind", "n_parts", "n_holes", "n_vertices",
                         F.col("min_x").alias("min_lon"), F.col("min_y").alias("min_lat"),
                         F.col("max_x").alias("max_lon"), F.col("max_y").alias("max_lat"))


def ingest_layer_file(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """A boundary layer from one GeoJSON file, converted to lon/lat and stored with its geometry.

    Returns each feature's place in the file and its box before and after the conversion.
    """
    stored = sinks.save_and_read(read_layer_file(spark, path), out or job_dir(spark, "layer_file"), "overwrite")
    here, there = G.bbox(F.col("file_coords")), G.bbox(F.col("coords"))
    names = {"min_x": "min_lon", "min_y": "min_lat", "max_x": "max_lon", "max_y": "max_lat"}
    return stored.select(F.col("region_ord").alias("pos"), "region_name", *(here[k].alias(k) for k in names),
                         *(there[k].alias(name) for k, name in names.items()))


def region_area(spark: SparkSession, base: str) -> DataFrame:
    return I.region_area(SP.region_layer(_t(spark, base, "regions")))


def region_overlap_report(spark: SparkSession, base: str) -> DataFrame:
    return SP.region_overlap_report(SP.region_layer(SP.check_region_reference(_t(spark, base, "regions"))))


def region_name_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return RP.region_name_reconciliation(_t(spark, base, "regions"), _t(spark, base, "region_names"))


# ------------------------------------------------------------------ spatial

def spatial_join_intersects(spark: SparkSession, base: str) -> DataFrame:
    """Every (region, distinct parcel shape) pair whose closed shapes share a point."""
    return SP.spatial_join_intersects(SP.without_foreign_outlines(_t(spark, base, "parcels")),
                                      SP.region_layer(SP.check_region_reference(_t(spark, base, "regions"))))


def assign_region(spark: SparkSession, base: str) -> DataFrame:
    return estimate(spark, base).assigned.select(*SP.PARCEL_KEY, "region_ord", "region_name", "n_matches")


def drop_unassigned(spark: SparkSession, base: str) -> DataFrame:
    return SP.drop_unassigned(assign_region(spark, base))


def parcel_region_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Per parcel id: the region of its latest-in-layer assigned shape and the published region id."""
    assigned = assign_region(spark, base)
    per_id = (assigned.groupBy("parcel_id")
              .agg(F.max_by(F.struct("region_ord", "region_name"), "region_ord").alias("w"))
              .select("parcel_id", F.col("w.region_ord").alias("region_ord"),
                      F.col("w.region_name").alias("region_name")))
    names = _t(spark, base, "region_names").select("region_name", F.col("geoid").alias("region_geoid"))
    return per_id.join(names, "region_name", "left").select("parcel_id", "region_ord", "region_name", "region_geoid")


def unassigned_parcels(spark: SparkSession, base: str) -> DataFrame:
    return D.unassigned_parcels(estimate(spark, base).located)


def approx_region_parcel_counts(spark: SparkSession, base: str) -> DataFrame:
    return RP.approx_region_parcel_counts(estimate(spark, base).located)


# ------------------------------------------------------------------ estimate

def region_zone_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    return estimate(spark, base).crosswalk


def sum_by_region(spark: SparkSession, base: str) -> DataFrame:
    return estimate(spark, base).sums


def region_population_2019(spark: SparkSession, base: str) -> DataFrame:
    return D.region_population(estimate(spark, base), 2019)


def percent_of_total(spark: SparkSession, base: str) -> DataFrame:
    return I.percent_of_total(estimate(spark, base).sums)


def population_density(spark: SparkSession, base: str) -> DataFrame:
    est = estimate(spark, base)
    return I.population_density(est.sums, est.layer)


def join_region_area(spark: SparkSession, base: str) -> DataFrame:
    est = estimate(spark, base)
    return I.join_region_area(est.sums, est.layer)


def join_region_names(spark: SparkSession, base: str) -> DataFrame:
    return (I.join_region_names(estimate(spark, base).sums, _t(spark, base, "region_names"))
            .select("geoid", "region_type", "region_name", "year", "measure", "value"))


def allocation_coverage(spark: SparkSession, base: str) -> DataFrame:
    return D.allocation_coverage(estimate(spark, base))


def allocation_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Block-group populations predicted from tract totals, beside the census."""
    return gaps.allocation_accuracy(_t(spark, base, "parcels"), _t(spark, base, "bg_facts"), _t(spark, base, "tract_facts"))


def missing_estimate_causes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Why neighbourhood counts are missing; the records at fault are stored as a repair list."""
    causes, parcels, facts = gaps.missing_estimate_causes(estimate(spark, base))
    out = out or job_dir(spark, "repair_list")
    sinks.save(parcels, f"{out}/parcels", "overwrite")
    sinks.save(facts, f"{out}/facts", "overwrite")
    return causes


def region_estimates_moe(spark: SparkSession, base: str) -> DataFrame:
    """Neighbourhood counts and margins of error from what is known."""
    return gaps.region_estimates_moe(
        SP.without_foreign_outlines(_t(spark, base, "parcels")), _t(spark, base, "bg_facts"),
        _t(spark, base, "tract_facts"), SP.check_region_reference(_t(spark, base, "regions")))


def region_profile_wide(spark: SparkSession, base: str) -> DataFrame:
    """One row per neighbourhood: area and every yearly count, percentage and density as columns."""
    return D.region_profile_wide(estimate(spark, base))


def region_demographics_frame(spark: SparkSession, base: str, config: MeasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The estimate as a lazy DataFrame (nothing stored)."""
    return D.region_demographics(estimate(spark, base, config), _t(spark, base, "region_names"), config)


def region_demographics(spark: SparkSession, base: str, out: str | None = None, mode: str = "overwrite") -> DataFrame:
    """The project's main job: the neighbourhood estimate, stored with an explicit save mode
    and returned as stored. Results of earlier runs stay readable."""
    out = out or f"{shared_dir(spark)}/dasymetry/tables/region_demographics"
    return sinks.save_version(region_demographics_frame(spark, base), out, mode)


def write_table(spark: SparkSession, base: str, out: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Store the estimate at `out` in save mode error, overwrite or append; returns the stored rows."""
    out = out or job_dir(spark, "region_demographics")
    return sinks.save_version(region_demographics_frame(spark, base), out, mode)


def region_demographics_county_refresh(spark: SparkSession, base: str, county: str | None = None,
                                       out: str | None = None) -> DataFrame:
    """Recompute one county and replace only that county's partition of the stored table.

    The new rows are complete before the old ones go, and a county that no
    longer has rows becomes empty. With no county given, the first county of
    the block-group facts is refreshed.
    """
    if county is None:
        first = (_t(spark, base, "bg_facts").select(F.substring("geoid", 1, 5).alias("c"))
                 .where(F.length("c") == 5).agg(F.min("c")).first()[0])
        county = first or ""
    config = DEFAULT_CONFIG.with_counties(county)
    shared_dir(spark)
    rows = region_demographics_frame(spark, base, config).select(F.lit(county).alias("county"), "*").checkpoint()
    out = out or f"{shared_dir(spark)}/dasymetry/tables/region_demographics_by_county"
    sinks.save(rows.drop("county"), f"{out}/county={county}", "overwrite")
    return rows

