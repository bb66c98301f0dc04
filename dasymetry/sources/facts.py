"""Census fact selection: counties, measures and years."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dasymetry.config import DEFAULT_CONFIG, LEVEL_LENGTHS, MeasureConfig


def county_condition(geoid: Column, counties) -> Column:
    """geoid starts with one of the county prefixes (always true when none are given).

    Written as `startswith` so the predicate reaches the Parquet scan.
    """
    if not counties:
        return F.lit(True)
    return reduce(lambda a, b: a | b, [geoid.startswith(c) for c in counties])


def measure_year_condition(measure: Column, year: Column, measures: dict) -> Column:
    """measure is listed and the year is allowed for it.

    Measures sharing a year list form one IN clause each, which keeps the
    predicate small and lets Parquet skip row groups on measure and year.
    """
    by_years = defaultdict(list)
    for m, years in measures.items():
        by_years[tuple(sorted(int(y) for y in years))].append(m)
    clauses = [measure.isin(ms) & year.isin(list(ys)) for ys, ms in by_years.items()]
    return reduce(lambda a, b: a | b, clauses) if clauses else F.lit(False)


def filter_facts(facts: DataFrame, level: str = "bg", config: MeasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep the facts of the chosen counties, and of listed measures in their allowed years.

    Rows are kept unchanged; repeats and NULL values stay.
    """
    cond = county_condition(F.col("geoid"), config.counties) & measure_year_condition(
        F.col("measure"), F.col("year"), config.measures(level))
    return facts.filter(cond)


def project_rename(facts: DataFrame) -> DataFrame:
    """The canonical four-column form: zone, year, measure, value."""
    return facts.select(F.col("geoid").alias("zone"), "year", "measure", "value")


def latest_facts(facts: DataFrame) -> DataFrame:
    """One row per geoid, year and measure: value and margin of the latest load, the largest where loads tie."""
    def newest(column: str) -> Column:
        return F.max(F.struct("loaded_at", column))[column].alias(column)

    return facts.groupBy("geoid", "year", "measure").agg(newest("value"), newest("moe"))


def selected_facts(bg_facts: DataFrame, tract_facts: DataFrame, config: MeasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Selected facts of both levels in one long table: level, zone, year, measure, value."""
    parts = []
    for level, df in (("bg", bg_facts), ("tract", tract_facts)):
        parts.append(filter_facts(df, level, config).select(
            F.lit(level).alias("level"), F.col("geoid").alias("zone"), "year", "measure", "value"))
    return parts[0].unionByName(parts[1])


def load_census_facts(bg_facts: DataFrame, tract_facts: DataFrame,
                      config: MeasureConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Selected facts of both levels, split into (kept, quarantined).

    A selected row whose geoid does not have its level's length goes to the
    quarantine with the reason 'bad_geoid_length' instead of the output.
    """
    rows = None
    for level, df in (("bg", bg_facts), ("tract", tract_facts)):
        part = filter_facts(df, level, config).select(
            F.lit(level).alias("level"), "geoid", "year", "measure", "value", "loaded_at")
        rows = part if rows is None else rows.unionByName(part)
    good_len = (
        F.when(F.col("level") == "bg", F.length("geoid") == LEVEL_LENGTHS["bg"])
        .otherwise(F.length("geoid") == LEVEL_LENGTHS["tract"])
    )
    rows = rows.withColumn("_ok", F.coalesce(good_len, F.lit(False)))
    kept = rows.filter("_ok").drop("_ok")
    quarantined = rows.filter(~F.col("_ok")).drop("_ok").withColumn("reason", F.lit("bad_geoid_length"))
    return kept, quarantined
