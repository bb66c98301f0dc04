"""Neighbourhood counts, percentages, density and labels.

Counts are summed through a zone -> region crosswalk: parcels are first
reduced to (level, zone, region, weight) rows, and only those few rows meet
the facts. The parcel x measure x year fan-out of a naive plan never exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dasymetry.config import DEFAULT_CONFIG, DENSITY_MEASURE, TOTAL_MEASURE, MeasureConfig
from dasymetry.functions.columns import prefix, safe_div, strict_sum
from dasymetry.operators.allocate import broadcast_if_small, explode_levels


def named_blocks(named: DataFrame) -> DataFrame:
    """Assigned parcel units and rows per (block_geoid, region_name)."""
    return named.groupBy("block_geoid", "region_name").agg(strict_sum("units").alias("units"), F.sum("n_rows").alias("n_rows"))


def eligible_blocks(named: DataFrame, facts: DataFrame) -> DataFrame:
    """Assigned parcel units per (block_geoid, region_name), for blocks whose
    block group and tract both have a selected fact row.

    `named` holds assigned parcel shapes with `units` (strict sums) and
    `n_rows`; `facts` the selected long facts (level, zone, ...). Blocks are
    aggregated first, so the eligibility joins run on a table the size of
    the block list, not the parcel list. The list of zones with facts is
    broadcast only after it has been counted (see `broadcast_if_small`), so
    the eligibility test never shuffles parcel rows.
    """
    blocks = named_blocks(named)
    zones = broadcast_if_small(facts.select("level", "zone").distinct())
    bg_z = zones.where(F.col("level") == "bg").select(F.col("zone").alias("_bg"))
    tr_z = zones.where(F.col("level") == "tract").select(F.col("zone").alias("_tr"))
    blocks = blocks.withColumn("_bg", prefix("block_geoid", 12)).withColumn("_tr", prefix("block_geoid", 11))
    return (blocks.join(bg_z, "_bg", "left_semi").join(tr_z, "_tr", "left_semi").drop("_bg", "_tr"))


def region_zone_crosswalk(eligible: DataFrame, totals: DataFrame) -> DataFrame:
    """Share of each zone's facts going to each region: level, zone, region_name, weight, n_parcels.

    weight = assigned units of the zone in the region / units of the whole
    zone (NULL if any unit count is NULL or the zone has no units). Zero
    weights stay, so a missing fact still makes its region's sum missing.
    """
    per_zone = (explode_levels(eligible)
                .groupBy("level", "zone", "region_name")
                .agg(strict_sum("units").alias("units"), F.sum("n_rows").alias("n_parcels")))
    return (per_zone.join(totals.select("level", "zone", "zone_units"), ["level", "zone"], "inner")
            .select("level", "zone", "region_name",
                    safe_div(F.col("units"), F.col("zone_units")).alias("weight"),
                    F.col("n_parcels").cast("bigint").alias("n_parcels")))


def measured_years(facts: DataFrame, totals: DataFrame) -> DataFrame:
    """Every (measure, year) that some fact of a parcel-holding zone carries."""
    return facts.join(totals.select("level", "zone"), ["level", "zone"], "left_semi").select("measure", "year").distinct()


def sum_by_region(crosswalk: DataFrame, facts: DataFrame, totals: DataFrame,
                  config: MeasureConfig = DEFAULT_CONFIG, pairs: DataFrame | None = None) -> DataFrame:
    """Region counts per measure and year: region_name, year, measure, value.

    value = sum over crosswalk rows and matching facts of weight * value
    (NULL if any term is NULL). Every region with an eligible parcel gets
    every (measure, year) that some fact of a parcel-holding zone carries;
    cells no parcel reaches are 0. With only some zones' facts, `pairs` must
    name every (measure, year), see `measured_years`.
    """
    counts = (crosswalk.join(facts, ["level", "zone"], "inner")
              .groupBy("region_name", "measure", "year")
              .agg(strict_sum(F.col("weight") * F.col("value")).alias("value"))
              .withColumn("_hit", F.lit(True)))
    pairs = measured_years(facts, totals) if pairs is None else pairs
    config_pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(y).alias("year"))
                             for m, y in config.measure_year_pairs()])
    grid = (crosswalk.select("region_name").distinct()
            .withColumn("_p", F.explode(config_pairs))
            .select("region_name", F.col("_p.measure").alias("measure"), F.col("_p.year").alias("year"))
            .join(pairs, ["measure", "year"], "left_semi"))
    return (grid.join(counts, ["region_name", "measure", "year"], "left")
            .select("region_name", "year", "measure",
                    F.when(F.col("_hit").isNull(), F.lit(0.0)).otherwise(F.col("value")).alias("value")))


def percent_of_total(sums: DataFrame) -> DataFrame:
    """perc_<x> = pop_<x> / pop_total * 100 per region and year, taken after summing."""
    w = Window.partitionBy("region_name", "year")
    is_total = F.col("measure") == TOTAL_MEASURE
    return (sums
            .withColumn("_has_total", F.max(is_total.cast("int")).over(w))
            .withColumn("_total", F.max(F.when(is_total, F.col("value"))).over(w))
            .where((F.col("_has_total") == 1) & F.col("measure").startswith("pop_") & ~is_total)
            .select("region_name", "year",
                    F.concat(F.lit("perc_"), F.substring("measure", 5, 1000)).alias("measure"),
                    (safe_div(F.col("value"), F.col("_total")) * 100).alias("value")))


def region_area(layer: DataFrame) -> DataFrame:
    """Area in square metres of each polygon: region_ord, region_name, area_m2."""
    return layer.select("region_ord", "region_name", "area_m2")


def name_areas(layer: DataFrame) -> DataFrame:
    """Area per region name, summed over that name's polygons (NULL if one is unreadable)."""
    return layer.where(F.col("region_name").isNotNull()).groupBy("region_name").agg(strict_sum("area_m2").alias("area_m2"))


def join_region_area(sums: DataFrame, layer: DataFrame) -> DataFrame:
    return sums.join(name_areas(layer), "region_name", "left").select("region_name", "year", "measure", "value", "area_m2")


def population_density(sums: DataFrame, layer: DataFrame) -> DataFrame:
    """People per square metre: pop_total / area of the region name, per year."""
    return (sums.where(F.col("measure") == TOTAL_MEASURE)
            .join(name_areas(layer), "region_name", "left")
            .select("region_name", "year", F.lit(DENSITY_MEASURE).alias("measure"),
                    safe_div(F.col("value"), F.col("area_m2")).alias("value")))


def check_unique_names(names: DataFrame) -> None:
    """Fail when a region name occurs twice in the names table (it would duplicate rows)."""
    dup = names.groupBy("region_name").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"region name repeated in the names table: {dup[0]['region_name']!r}")


def join_region_names(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Attach region geoid and type by exact name; unmatched rows keep NULLs."""
    return rows.join(names.select("geoid", "region_type", "region_name"), "region_name", "left")
