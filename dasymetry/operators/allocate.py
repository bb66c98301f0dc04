"""Spreading zone facts onto parcels in proportion to housing units.

A parcel's weight in a census zone is its housing units over the units of
all parcel rows of the zone. Zone totals are an aggregation with map-side
partial sums, so one very large zone (a development holding a tenth of all
parcels) never lands in a single task.

The per-parcel joins that follow meet a zone table (totals, or the facts of
each zone). That table is stored and counted first: within a row bound it is
broadcast and the parcel rows are joined where they were read; beyond it the
join shuffles on the zone, and zones holding more than ZONE_ROWS_PER_TASK
parcel rows are salted, their parcel rows dealt over several buckets and
their few zone rows copied into each, so no task takes a whole hot zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dasymetry.config import DEFAULT_CONFIG, LEVEL_LENGTHS, MeasureConfig
from dasymetry.functions.columns import prefix, safe_div, strict_sum
from dasymetry.operators.reshape import pivot_zone_facts
from dasymetry.session import shared_dir, spread_over_cores
from dasymetry.sources.facts import filter_facts

# Most zone rows (level, zone, units) joined to parcel rows by broadcast, about 100 MB;
# a larger zone table is joined by shuffling both sides on the zone.
MAX_BROADCAST_ZONES = 2_000_000
# Most selected fact rows (zone, year, measure, value) joined to parcel rows by broadcast.
MAX_BROADCAST_FACTS = 2_000_000
# Parcel rows of one zone that one shuffled join task takes; a zone with more is salted.
ZONE_ROWS_PER_TASK = 1_000_000


def geoid_prefix(parcels: DataFrame) -> DataFrame:
    """County, tract and block-group keys of each distinct block id (NULL when too short)."""
    return (parcels.select("block_geoid").where(F.col("block_geoid").isNotNull()).distinct()
            .select("block_geoid",
                    prefix("block_geoid", 5).alias("county"),
                    prefix("block_geoid", 11).alias("tract"),
                    prefix("block_geoid", 12).alias("block_group")))


def filter_valid_geoid(parcels: DataFrame, n: int = 12) -> DataFrame:
    """Parcel rows whose block id has at least n characters (content is not checked)."""
    return parcels.filter(F.length("block_geoid") >= n)


def explode_levels(df: DataFrame, id_col: str = "block_geoid", levels=None) -> DataFrame:
    """One row per input row and zone level it names: adds `level` and `zone`.

    Rows whose id is too short for a level are left out of that level.
    """
    levels = levels or LEVEL_LENGTHS
    zones = F.array(*[F.struct(F.lit(lv).alias("level"), prefix(id_col, n).alias("zone"))
                      for lv, n in levels.items()])
    return (df.withColumn("_lz", F.explode(zones))
            .select("*", F.col("_lz.level").alias("level"), F.col("_lz.zone").alias("zone"))
            .drop("_lz")
            .where(F.col("zone").isNotNull()))


def zone_unit_totals(parcels: DataFrame, levels=None) -> DataFrame:
    """Housing units per census zone: level, zone, zone_units (NULL if any is NULL), n_rows."""
    return (explode_levels(parcels.select("block_geoid", "units"), levels=levels)
            .groupBy("level", "zone")
            .agg(strict_sum("units").alias("zone_units"), F.count(F.lit(1)).alias("n_rows")))


def stored_with_bound(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """`df` checkpointed into the shared folder, and whether it has at most `max_rows` rows.

    The count is taken on the stored rows, so the size is known, not
    estimated, before any join is planned.
    """
    shared_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return stored, stored.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """`df` stored and marked for broadcast when it has at most `max_rows` rows (default MAX_BROADCAST_ZONES)."""
    stored, fits = stored_with_bound(df, MAX_BROADCAST_ZONES if max_rows is None else max_rows)
    return F.broadcast(stored) if fits else stored


def hot_zone_salts(totals: DataFrame, keys=("level", "zone")) -> DataFrame:
    """(keys, n_salt) of zones holding more than ZONE_ROWS_PER_TASK parcel rows.

    At most (all parcel rows / ZONE_ROWS_PER_TASK) zones qualify, so the
    list is small by construction and is broadcast.
    """
    per_task = ZONE_ROWS_PER_TASK
    return F.broadcast(totals.where(F.col("n_rows") > per_task)
                       .select(*keys, F.ceil(F.col("n_rows") / per_task).cast("int").alias("_n_salt")))


def salted_join(many: DataFrame, few: DataFrame, keys: list[str], salts: DataFrame,
                spread_cols: list[str]) -> DataFrame:
    """Inner equi-join on `keys` of a table with many rows per key and one with few, hot keys split.

    A key listed in `salts` with n_salt = s sends each of its `many` rows to
    one of s buckets, chosen by a hash of `spread_cols` (so a retried task
    buckets its rows alike), and copies its `few` rows into all s buckets;
    the join then runs on (keys, bucket). Other keys keep one bucket.
    """
    n = F.coalesce(F.col("_n_salt"), F.lit(1))
    m = (many.join(salts, keys, "left")
         .withColumn("_salt", F.pmod(F.xxhash64(*spread_cols), n).cast("int")).drop("_n_salt"))
    f = (few.join(salts, keys, "left")
         .withColumn("_salt", F.explode(F.sequence(F.lit(0), n - 1))).drop("_n_salt"))
    return m.join(f, [*keys, "_salt"], "inner").drop("_salt")


def zone_totals_for_join(parcels: DataFrame, levels=None) -> tuple[DataFrame, bool]:
    """Zone totals stored and counted, and whether they are within MAX_BROADCAST_ZONES rows."""
    return stored_with_bound(zone_unit_totals(parcels, levels), MAX_BROADCAST_ZONES)


def _join_zone_table(rows: DataFrame, table: DataFrame, keys: list[str], fits: bool, totals: DataFrame) -> DataFrame:
    """Parcel rows joined to a zone table: broadcast when it fits, else salted on hot zones."""
    if fits:
        return rows.join(F.broadcast(table), keys, "inner")
    return salted_join(rows, table, keys, hot_zone_salts(totals, keys), ["parcel_id", "block_geoid", "units"])


def join_zone_totals(parcels: DataFrame, n: int = 12) -> DataFrame:
    """Each parcel row with its zone (first n characters) and that zone's unit total."""
    level = {v: k for k, v in LEVEL_LENGTHS.items()}.get(n, f"len{n}")
    totals, fits = zone_totals_for_join(parcels, {level: n})
    return _join_zone_totals(parcels, n, totals, fits)


def _join_zone_totals(parcels: DataFrame, n: int, totals: DataFrame, fits: bool) -> DataFrame:
    rows = filter_valid_geoid(parcels, n).select("parcel_id", "block_geoid", "units",
                                                  F.substring("block_geoid", 1, n).alias("zone"))
    table = totals.select("zone", "zone_units")
    return (_join_zone_table(rows, table, ["zone"], fits, totals.select("zone", "n_rows"))
            .select("parcel_id", "block_geoid", "units", "zone", "zone_units"))


def unit_share(parcels: DataFrame) -> DataFrame:
    """Weight of each parcel row in its block group and its tract.

    weight = units / zone_units, NULL when either is NULL or the zone has no
    units. No parcel is dropped for lacking a region or facts.
    """
    totals, fits = zone_totals_for_join(parcels)
    rows = explode_levels(parcels.select("parcel_id", "block_geoid", "units"))
    table = totals.select("level", "zone", "zone_units")
    return (_join_zone_table(rows, table, ["level", "zone"], fits, totals)
            .select("parcel_id", "block_geoid", "level", "zone", "units", "zone_units",
                    safe_div(F.col("units"), F.col("zone_units")).alias("weight")))


def _level_weights(parcels: DataFrame, n: int, totals: DataFrame, fits: bool) -> DataFrame:
    return (_join_zone_totals(parcels, n, totals, fits)
            .select("parcel_id", "block_geoid", "zone",
                    safe_div(F.col("units"), F.col("zone_units")).alias("weight")))


def join_zone_facts(parcels: DataFrame, facts: DataFrame, level: str = "bg",
                    config: MeasureConfig = DEFAULT_CONFIG, ids: DataFrame | None = None) -> DataFrame:
    """Every weighted parcel row paired with every selected fact of its zone (many to many).

    The pairing multiplies each parcel row by the facts of its zone (about 80
    at block-group level), so the weighted rows are first spread over all
    cores when the scan left them on fewer tasks. The selected facts are
    broadcast within MAX_BROADCAST_FACTS rows. Beyond that the join shuffles
    on the zone with hot zones salted; each parcel row then meets one row with
    the list of its zone's facts, and the pairs are made from the joined row.
    With `ids` (distinct parcel_id), only these parcels are paired; weights
    still follow from all parcel rows.
    """
    n = LEVEL_LENGTHS[level]
    totals, fits = zone_totals_for_join(parcels, {level: n})
    rows = parcels.select("parcel_id", "block_geoid", "units")
    rows = spread_over_cores(rows) if ids is None else rows.join(ids, "parcel_id", "left_semi")
    weights = _level_weights(rows, n, totals, fits)
    sel = filter_facts(facts, level, config).select(F.col("geoid").alias("zone"), "year", "measure", "value")
    sel, facts_fit = stored_with_bound(sel, MAX_BROADCAST_FACTS)
    if facts_fit:
        joined = weights.join(F.broadcast(sel), "zone", "inner")
    else:
        lists = sel.groupBy("zone").agg(F.collect_list(F.struct("year", "measure", "value")).alias("facts"))
        joined = salted_join(weights, lists, ["zone"], hot_zone_salts(totals.select("zone", "n_rows"), ["zone"]),
                             ["parcel_id", "block_geoid"]).select("parcel_id", "block_geoid", "zone", "weight", F.inline("facts"))
    return joined.select("parcel_id", "block_geoid", "zone", "weight", "year", "measure", "value")


def apportion_value(zone_facts: DataFrame) -> DataFrame:
    """Each parcel's share of a zone fact: estimate = weight * value, never rounded."""
    return zone_facts.select("parcel_id", "zone", "year", "measure",
                             (F.col("weight") * F.col("value")).alias("estimate"))


def parcel_estimates(parcels: DataFrame, facts: DataFrame, level: str,
                     config: MeasureConfig = DEFAULT_CONFIG, ids: DataFrame | None = None) -> DataFrame:
    """Facts of one level spread onto parcel rows, or onto those of `ids`: value = weight * fact value."""
    return (join_zone_facts(parcels, facts, level, config, ids)
            .select("parcel_id", "block_geoid", "zone", "year", "measure", "weight",
                    (F.col("weight") * F.col("value")).alias("value")))


def pivot_measures(parcels: DataFrame, facts: DataFrame, level: str = "bg",
                   config: MeasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Parcel estimates of a level as one `<measure>_<year>` column per configured pair.

    Facts are pivoted once for each zone and each parcel multiplies the one
    wide row of its zone, so there is never a row for a parcel and a measure.
    Repeated facts of a cell add up, and so do repeated rows of a parcel and
    block. A NULL among them makes the cell NULL; a cell without facts reads
    0. Parcels whose zone has no selected fact are left out.
    """
    measures = config.measures(level)
    n = LEVEL_LENGTHS[level]
    totals, fits = zone_totals_for_join(parcels, {level: n})
    weights = _level_weights(parcels.select("parcel_id", "block_geoid", "units"), n, totals, fits).groupBy(
        "parcel_id", "block_geoid", "zone").agg(strict_sum("weight").alias("weight"))
    selected = filter_facts(facts, level, config).select(F.col("geoid").alias("zone"), "year", "measure", "value")
    zones, zones_fit = stored_with_bound(pivot_zone_facts(selected, measures), MAX_BROADCAST_FACTS // 100)
    if zones_fit:
        joined = weights.join(F.broadcast(zones), "zone")
    else:
        joined = salted_join(weights, zones, ["zone"], hot_zone_salts(totals.select("zone", "n_rows"), ["zone"]),
                             ["parcel_id", "block_geoid"])
    names = [f"{m}_{y}" for m, years in measures.items() for y in years]
    return joined.select("parcel_id", "block_geoid", *(
        F.when(F.col(f"{k}_n").isNull(), F.lit(0.0)).otherwise(F.col("weight") * F.col(f"{k}_sum")).alias(k) for k in names))


def parcels_with_facts(parcels: DataFrame, facts: DataFrame, level: str,
                       config: MeasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct ids of the parcels that have estimates at a level: those whose zone has a selected fact."""
    n = LEVEL_LENGTHS[level]
    zones = broadcast_if_small(filter_facts(facts, level, config).select(F.col("geoid").alias("zone")).distinct())
    return (filter_valid_geoid(parcels, n).select("parcel_id", F.substring("block_geoid", 1, n).alias("zone"))
            .join(zones, "zone", "left_semi").select("parcel_id").distinct())


def combine_levels(parcels: DataFrame, bg_facts: DataFrame, tract_facts: DataFrame,
                   config: MeasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Parcel estimates of both levels, kept only for parcel ids present at both levels.

    Parcels are picked before they meet their facts, so what is shuffled by
    id are parcel rows and never the many estimates made from them.
    """
    cols = ["level", "parcel_id", "block_geoid", "year", "measure", "value"]
    bg_ids = parcels_with_facts(parcels, bg_facts, "bg", config)
    tract_ids = parcels_with_facts(parcels, tract_facts, "tract", config)
    bg = parcel_estimates(parcels, bg_facts, "bg", config, tract_ids).withColumn("level", F.lit("bg")).select(cols)
    tract = parcel_estimates(parcels, tract_facts, "tract", config, bg_ids).withColumn("level", F.lit("tract")).select(cols)
    return bg.unionByName(tract)
