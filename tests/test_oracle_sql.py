"""Jobs whose result plain SQL can state, run against DuckDB over the same tables."""

import pytest

from dasymetry.plans import check_sql as Q
from dasymetry.plans import gaps, jobs, publishing
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "scan_table": (jobs.scan_table, Q.SCAN_TABLE_SQL),
    "union_tables": (jobs.union_tables, Q.UNION_TABLES_SQL),
    "project_rename": (jobs.project_rename, Q.PROJECT_RENAME_SQL),
    "filter_facts": (jobs.filter_facts, Q.FILTER_FACTS_SQL),
    "load_census_facts": (jobs.load_census_facts, Q.LOAD_CENSUS_FACTS_SQL),
    "fact_quality_report": (jobs.fact_quality_report, Q.FACT_QUALITY_REPORT_SQL),
    "tract_blockgroup_consistency": (jobs.tract_blockgroup_consistency, Q.TRACT_BLOCKGROUP_CONSISTENCY_SQL),
    "split_measure_year": (jobs.split_measure_year, Q.SPLIT_MEASURE_YEAR_SQL),
    "filter_valid_geoid": (jobs.filter_valid_geoid, Q.FILTER_VALID_GEOID_SQL),
    "geoid_prefix": (jobs.geoid_prefix, Q.GEOID_PREFIX_SQL),
    "zone_unit_totals": (jobs.zone_unit_totals, Q.ZONE_UNIT_TOTALS_SQL),
    "join_zone_totals": (jobs.join_zone_totals, Q.JOIN_ZONE_TOTALS_SQL),
    "unit_share": (jobs.unit_share, Q.UNIT_SHARE_SQL),
    "join_zone_facts": (jobs.join_zone_facts, Q.JOIN_ZONE_FACTS_SQL),
    "apportion_value": (jobs.apportion_value, Q.APPORTION_VALUE_SQL),
    "parcel_estimates_block_group": (jobs.parcel_estimates_block_group, Q.PARCEL_ESTIMATES_BLOCK_GROUP_SQL),
    "parcel_estimates_tract": (jobs.parcel_estimates_tract, Q.PARCEL_ESTIMATES_TRACT_SQL),
    "combine_levels": (jobs.combine_levels, Q.COMBINE_LEVELS_SQL),
    "distinct_geometry": (jobs.distinct_geometry, Q.DISTINCT_GEOMETRY_SQL),
    "drop_reorder": (jobs.drop_reorder, Q.DROP_REORDER_SQL),
    "region_name_reconciliation": (jobs.region_name_reconciliation, Q.REGION_NAME_RECONCILIATION_SQL),
    "derive_file_names": (publishing.derive_file_names, Q.DERIVE_FILE_NAMES_SQL),
    "list_data_files": (publishing.list_data_files, Q.LIST_DATA_FILES_SQL),
    "publish_upsert": (publishing.publish_upsert, Q.PUBLISH_UPSERT_SQL),
    "allocation_accuracy": (jobs.allocation_accuracy, gaps.ALLOCATION_ACCURACY_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, sf):
    job, sql = CASES[name]
    base = data_dir(sf)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("name", ["join_zone_totals", "unit_share", "parcel_estimates_block_group",
                                  "parcel_estimates_tract", "join_zone_facts", "combine_levels"])
def test_shuffled_and_salted_zone_joins_match_sql(spark, monkeypatch, name):
    from dasymetry.operators import allocate

    # Force the path taken when zone and fact tables are too large to broadcast, with tiny salt buckets.
    monkeypatch.setattr(allocate, "MAX_BROADCAST_ZONES", 0)
    monkeypatch.setattr(allocate, "MAX_BROADCAST_FACTS", 0)
    monkeypatch.setattr(allocate, "ZONE_ROWS_PER_TASK", 50)
    job, sql = CASES[name]
    base = data_dir("odd")
    df = job(spark, base)
    assert "_salt" not in df.columns
    assert_same(df, base, sql)
