"""Measure configuration of the neighbourhood estimate.

The published estimate uses a fixed set of census measures. They are kept
here as data, so other measure sets, years and counties are a parameter and
not a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Block-group person counts spread onto parcels (all survey years).
BLOCK_GROUP_PERSON_MEASURES = (
    "pop_total",
    "pop_white",
    "pop_black",
    "pop_native",
    "pop_AAPI",
    "pop_other",
    "pop_two_or_more_races",
    "pop_under_20",
    "pop_20_64",
    "pop_65_plus",
    "pop_veteran",
)
# Block-group household count, published from 2016 on.
HOUSEHOLD_MEASURE = "hh_limited_english"
HOUSEHOLD_YEARS = (2016, 2017, 2018, 2019)
# Tract-level person count.
TRACT_MEASURE = "pop_hispanic_or_latino"
SURVEY_YEARS = (2013, 2014, 2015, 2016, 2017, 2018, 2019)

TOTAL_MEASURE = "pop_total"
DENSITY_MEASURE = "density"

# Zone levels: name and the length of the block-id prefix naming the zone.
LEVEL_LENGTHS = {"bg": 12, "tract": 11}


@dataclass(frozen=True)
class MeasureConfig:
    """Which facts are selected and which ratios are derived.

    counties: block-id prefixes to keep; empty means every county.
    bg_measures: block-group measure -> allowed years.
    tract_measures: tract measure -> allowed years.
    """

    bg_measures: dict = field(
        default_factory=lambda: {
            **{m: SURVEY_YEARS for m in BLOCK_GROUP_PERSON_MEASURES},
            HOUSEHOLD_MEASURE: HOUSEHOLD_YEARS,
        }
    )
    tract_measures: dict = field(default_factory=lambda: {TRACT_MEASURE: SURVEY_YEARS})
    counties: tuple = ()

    def with_counties(self, *counties: str) -> "MeasureConfig":
        return MeasureConfig(dict(self.bg_measures), dict(self.tract_measures), tuple(counties))

    def measures(self, level: str) -> dict:
        return self.bg_measures if level == "bg" else self.tract_measures

    def count_measures(self) -> list[str]:
        return list(self.bg_measures) + list(self.tract_measures)

    def ratio_measures(self) -> list[str]:
        """perc_<x> for every person count pop_<x> except the total, then density."""
        percs = [
            "perc_" + m[len("pop_"):]
            for m in self.count_measures()
            if m.startswith("pop_") and m != TOTAL_MEASURE
        ]
        return percs + [DENSITY_MEASURE]

    def measure_year_pairs(self) -> list[tuple[str, int]]:
        pairs = []
        for level in LEVEL_LENGTHS:
            for m, years in self.measures(level).items():
                pairs.extend((m, int(y)) for y in years)
        return pairs


DEFAULT_CONFIG = MeasureConfig()
