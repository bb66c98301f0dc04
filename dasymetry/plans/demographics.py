"""The neighbourhood estimate, end to end, as one lazy Spark plan.

Steps (every one a DataFrame operation):

1. zone totals: housing units per block group and tract over ALL parcel
   rows, before anything is dropped, so weights are fixed up front;
2. assignment: each distinct parcel shape goes to the last polygon in layer
   order that it meets (grid spatial join, exact test);
3. eligibility: a parcel counts only if its block group and its tract both
   have a selected fact and its region has a name;
4. crosswalk: (level, zone, region, weight) with weight = assigned units /
   zone units;
5. counts: crosswalk joined to the facts, summed per region, measure and
   year, then densified so unreached cells read 0;
6. ratios: percentages of the region total and people per square metre,
   then labels and published region ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dasymetry.config import DEFAULT_CONFIG, DENSITY_MEASURE, TOTAL_MEASURE, MeasureConfig
from dasymetry.functions.columns import prefix, safe_div, strict_sum
from dasymetry.operators import indicators as I
from dasymetry.operators.allocate import broadcast_if_small, zone_unit_totals
from dasymetry.operators.spatial import (assign_region, assigned_rows, located_rows,
                                         region_layer, with_parcel_geometry)
from dasymetry.sources.facts import selected_facts
from dasymetry.session import shared_dir
from dasymetry.sources.tables import OUTPUT_COLUMNS


class Estimate:
    """Intermediate tables of one estimate run, built lazily on first use.

    The crosswalk and the region sums are small (zones x regions, regions x
    measure-years) but feed several later steps; each is checkpointed once
    into the shared checkpoint folder, so the spatial join upstream of them
    runs once and later steps start from a short lineage.
    """

    def __init__(self, parcels: DataFrame, bg_facts: DataFrame, tract_facts: DataFrame, regions: DataFrame,
                 config: MeasureConfig = DEFAULT_CONFIG, cell_size: float | None = None,
                 region_source: str = "mercator"):
        self.parcels, self.regions, self.config, self.cell_size = parcels, regions, config, cell_size
        self.facts = selected_facts(bg_facts, tract_facts, config)
        self.layer = region_layer(regions, region_source)
        self._cache: dict = {}

    def _once(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def totals(self) -> DataFrame:
        """Units per zone over all parcel rows, stored once and broadcast when within its row bound,
        so the crosswalk and the (measure, year) list read it without another parcel scan."""
        return self._once("totals", lambda: broadcast_if_small(zone_unit_totals(self.parcels)))

    @property
    def assigned(self) -> DataFrame:
        """Winner region per distinct parcel shape."""
        return self._once("assigned", lambda: assign_region(self.parcels, self.layer, self.cell_size))

    @property
    def located(self) -> DataFrame:
        """Every parcel row with the name of its region."""
        return self._once("located", lambda: located_rows(self.parcels, self.layer, self.cell_size))

    @property
    def eligible(self) -> DataFrame:
        """Assigned units per block and named region, for blocks with facts at both levels."""
        return self._once("eligible", lambda: I.eligible_blocks(
            assigned_rows(self.parcels, self.layer, self.cell_size), self.facts))

    @property
    def crosswalk(self) -> DataFrame:
        def build():
            shared_dir(self.parcels.sparkSession)
            return I.region_zone_crosswalk(self.eligible, self.totals).checkpoint(eager=True)
        return self._once("crosswalk", build)

    @property
    def sums(self) -> DataFrame:
        def build():
            return I.sum_by_region(self.crosswalk, self.facts, self.totals, self.config).checkpoint(eager=True)
        return self._once("sums", build)


def build_estimate(parcels: DataFrame, bg_facts: DataFrame, tract_facts: DataFrame, regions: DataFrame,
                   config: MeasureConfig = DEFAULT_CONFIG, cell_size: float | None = None,
                   region_source: str = "mercator") -> Estimate:
    """All intermediate tables of one run; `region_source` is 'mercator' (EPSG:3857 metres) or 'lonlat'."""
    return Estimate(parcels, bg_facts, tract_facts, regions, config, cell_size, region_source)


def region_demographics(est: Estimate, names: DataFrame, config: MeasureConfig = DEFAULT_CONFIG,
                        check_names: bool = True) -> DataFrame:
    """Seven-column long output: counts, percentages and density per region and year."""
    if check_names:
        I.check_unique_names(names)
    return demographic_rows(est.sums, est.layer, names)


def demographic_rows(sums: DataFrame, layer: DataFrame, names: DataFrame) -> DataFrame:
    """The long output rows that follow from the regions' sums."""
    counts = sums.withColumn("measure_type", F.lit("count"))
    ratios = (I.percent_of_total(sums).unionByName(I.population_density(sums, layer))
              .withColumn("measure_type", F.lit("ratio")))
    rows = counts.unionByName(ratios)
    return I.join_region_names(rows, names).select(*OUTPUT_COLUMNS)


def profile_columns(config: MeasureConfig = DEFAULT_CONFIG) -> list[tuple[str, int]]:
    """(measure, year) of every wide profile column: counts, then percentages, then density."""
    counts = config.measure_year_pairs()
    years = {}
    for m, y in counts:
        years.setdefault(m, []).append(y)
    percs = [("perc_" + m[len("pop_"):], y) for m, y in counts
             if m.startswith("pop_") and m != TOTAL_MEASURE]
    density = [(DENSITY_MEASURE, y) for y in years.get(TOTAL_MEASURE, [])]
    return counts + percs + density


def region_profile_wide(est: Estimate, config: MeasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per region name: its area and every count, percentage and density as `<measure>_<year>`.

    The long rows are pivoted on a column list taken from the configuration,
    so no pass over the data discovers them; the table being pivoted has one
    row per region, measure and year, and a cell the long form lacks is NULL.
    """
    long = est.sums.unionByName(I.percent_of_total(est.sums)).unionByName(
        I.population_density(est.sums, est.layer))
    keys = [f"{m}_{y}" for m, y in profile_columns(config)]
    wide = (long.withColumn("_k", F.concat_ws("_", "measure", F.col("year").cast("string")))
            .groupBy("region_name").pivot("_k", keys).agg(F.first("value")))
    return (wide.join(I.name_areas(est.layer), "region_name", "left")
            .select("region_name", "area_m2", *[F.col(f"`{k}`").cast("double").alias(k) for k in keys]))


def region_population(est: Estimate, year: int = 2019) -> DataFrame:
    return (est.sums.where((F.col("measure") == "pop_total") & (F.col("year") == year))
            .select("region_name", "value"))


def allocation_coverage(est: Estimate) -> DataFrame:
    """How much of each county's census total reaches neighbourhoods, per measure and year."""
    facts = est.facts.withColumn("county", F.substring("zone", 1, 5))
    zone_total = (facts.groupBy("county", "measure", "year")
                  .agg(strict_sum("value").alias("zone_total")))
    allocated = (est.crosswalk.join(est.facts, ["level", "zone"], "inner")
                 .withColumn("county", F.substring("zone", 1, 5))
                 .groupBy("county", "measure", "year")
                 .agg(strict_sum(F.col("weight") * F.col("value")).alias("allocated"))
                 .withColumn("_hit", F.lit(True)))
    return (zone_total.join(allocated, ["county", "measure", "year"], "left")
            .select("county", "measure", "year", "zone_total",
                    F.when(F.col("_hit").isNull(), F.lit(0.0)).otherwise(F.col("allocated")).alias("allocated"))
            .withColumn("coverage", safe_div(F.col("allocated"), F.col("zone_total"))))


def unassigned_parcels(located: DataFrame) -> DataFrame:
    """Per county, the parcel rows of `located_rows` that reach no named neighbourhood."""
    un = with_parcel_geometry(located.where(F.col("region_name").isNull()).select("block_geoid", "geom_wkt", "units"))
    bad_geom = F.col("g.status") != "ok"
    return (un.groupBy(prefix("block_geoid", 5).alias("county"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("units").alias("units"),
                 F.sum(bad_geom.cast("long")).alias("n_bad_geometry")))
