"""How accurate the estimates are, and what stands behind the ones that are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dasymetry.config import DEFAULT_CONFIG, LEVEL_LENGTHS, TOTAL_MEASURE, MeasureConfig
from dasymetry.functions.columns import safe_div, strict_sum
from dasymetry.operators.allocate import explode_levels
from dasymetry.plans.demographics import Estimate, build_estimate
from dasymetry.session import shared_dir
from dasymetry.sources.facts import filter_facts, latest_facts

ALLOCATION_ACCURACY_SQL = """
WITH latest AS (
  SELECT geoid, year, max(value) AS value
  FROM (SELECT *, rank() OVER (PARTITION BY src, geoid, year ORDER BY loaded_at DESC) AS r
        FROM (SELECT 'bg' AS src, * FROM bg_facts UNION ALL SELECT 'tract', * FROM tract_facts)
        WHERE measure = 'pop_total')
  WHERE r = 1 AND length(geoid) = CASE src WHEN 'bg' THEN 12 ELSE 11 END
  GROUP BY geoid, year HAVING max(value) IS NOT NULL),
units AS (SELECT block_geoid AS block, units FROM parcels WHERE units IS NOT NULL AND length(block_geoid) >= 12),
bg AS (SELECT left(block, 12) AS zone, sum(units) AS units FROM units GROUP BY 1),
tract AS (SELECT left(block, 11) AS zone, sum(units) AS units FROM units GROUP BY 1 HAVING sum(units) > 0)
SELECT b.geoid, b.year, b.value AS census_value, coalesce(t.value * bg.units / tract.units, 0) AS estimate,
       coalesce(t.value * bg.units / tract.units, 0) / nullif(b.value, 0) AS ratio
FROM latest b JOIN latest t ON length(b.geoid) = 12 AND t.geoid = left(b.geoid, 11) AND t.year = b.year
JOIN tract ON tract.zone = t.geoid LEFT JOIN bg ON bg.zone = b.geoid"""


def _missing(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def allocation_accuracy(parcels: DataFrame, bg_facts: DataFrame, tract_facts: DataFrame,
                        measure: str = TOTAL_MEASURE) -> DataFrame:
    """Block-group counts predicted from their tract's count and housing units, beside the census count.

    This is the spreading method applied where the answer is known. Units are
    summed per block group before anything is joined.
    """
    def latest(facts: DataFrame, level: str) -> DataFrame:
        wanted = (F.col("measure") == measure) & (F.length("geoid") == LEVEL_LENGTHS[level])
        return latest_facts(facts.where(wanted)).where("value is not null")

    units = (parcels.where("units is not null and length(block_geoid) >= 12")
             .groupBy(F.substring("block_geoid", 1, 12).alias("geoid")).agg(F.sum("units").alias("units")))
    tract_units = (units.groupBy(F.substring("geoid", 1, 11).alias("tract"))
                   .agg(F.sum("units").alias("tract_units")).where("tract_units > 0"))
    tracts = latest(tract_facts, "tract").select(F.col("geoid").alias("tract"), "year", F.col("value").alias("tract_value"))
    return (latest(bg_facts, "bg").select("geoid", "year", F.col("value").alias("census_value"))
            .withColumn("tract", F.substring("geoid", 1, 11))
            .join(tracts, ["tract", "year"]).join(tract_units, "tract").join(units, "geoid", "left")
            .withColumn("estimate", F.coalesce(F.col("tract_value") * F.col("units") / F.col("tract_units"), F.lit(0.0)))
            .select("geoid", "year", "census_value", "estimate",
                    safe_div(F.col("estimate"), F.col("census_value")).alias("ratio")))


def missing_estimate_causes(est: Estimate) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(causes, parcels, facts): why region counts are NULL, and the records to repair.

    `causes` counts, for every missing count, its zones, those without known
    or with zero units, and the NULL units and facts in them. `parcels` are
    the rows of those zones with NULL units, or all rows of a zone whose units
    add up to 0; `facts` the zones' missing facts.
    """
    cells = est.facts.groupBy("level", "zone", "measure", "year").agg(_missing("value").alias("n_null_facts"))
    units = (explode_levels(est.parcels.select("block_geoid", "units")).groupBy("level", "zone")
             .agg(strict_sum("units").alias("zone_units"), _missing("units").alias("n_null_unit_rows")))
    shared_dir(est.parcels.sparkSession)
    sources = (est.crosswalk.select("level", "zone", "region_name").join(cells, ["level", "zone"])
               .join(est.sums.where("value is null"), ["region_name", "measure", "year"], "left_semi")
               .join(units, ["level", "zone"]).checkpoint())
    causes = sources.groupBy("region_name", "year", "measure").agg(
        F.count("*").alias("n_zones"), _missing("zone_units").alias("n_zones_null_units"),
        F.count_if(F.col("zone_units") == 0).alias("n_zones_zero_units"),
        F.sum("n_null_unit_rows").alias("n_null_unit_rows"), F.sum("n_null_facts").alias("n_null_facts"))
    zones = sources.select("level", "zone", "zone_units").distinct()
    parcels = explode_levels(est.parcels).join(zones, ["level", "zone"]).where("units is null or zone_units = 0")
    facts = est.facts.where("value is null").join(
        sources.select("level", "zone", "measure", "year").distinct(), ["level", "zone", "measure", "year"], "left_semi")
    return causes, parcels.drop("zone_units"), facts


def region_estimates_moe(parcels: DataFrame, bg_facts: DataFrame, tract_facts: DataFrame, regions: DataFrame,
                         config: MeasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Region counts with margins of error from what is known, and how many zones lack a value or a margin.

    Parcels without a unit count are left out, NULL facts are skipped, and of
    revised facts only the latest counts. Margins of independent zones add in
    quadrature.
    """
    latest = {"bg": latest_facts(bg_facts), "tract": latest_facts(tract_facts)}
    est = build_estimate(parcels.where("units is not null"), latest["bg"], latest["tract"], regions, config)
    bg, tract = (filter_facts(facts, level, config).select(
        F.lit(level).alias("level"), F.col("geoid").alias("zone"), "year", "measure", "value", "moe")
        for level, facts in latest.items())
    shares = est.crosswalk.where("weight is not null").join(bg.unionByName(tract), ["level", "zone"])
    return shares.groupBy("region_name", "year", "measure").agg(
        F.sum(F.col("weight") * F.col("value")).alias("value"),
        F.sqrt(F.sum(F.pow(F.col("weight") * F.col("moe"), F.lit(2.0)))).alias("moe"),
        F.count("*").alias("n_zones"), _missing("value").alias("n_null_value"), _missing("moe").alias("n_null_moe"))
