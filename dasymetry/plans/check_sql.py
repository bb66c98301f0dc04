"""Plain SQL statements of what some jobs return, used to test them.

Each constant restates one job's result as standard SQL over views named
like the input tables (DuckDB dialect). They restate the semantics
independently of the Spark plans, so a test can run both and compare.
Jobs that need geometry have no statement here; their tests use
brute-force checks instead.
"""

# Measures and years selected for block groups and tracts by default.
_BG_SELECTED = """(
    (measure IN ('pop_total', 'pop_white', 'pop_black', 'pop_native', 'pop_AAPI', 'pop_other',
                 'pop_two_or_more_races', 'pop_under_20', 'pop_20_64', 'pop_65_plus', 'pop_veteran')
     AND year BETWEEN 2013 AND 2019)
    OR (measure = 'hh_limited_english' AND year BETWEEN 2016 AND 2019))"""
_TRACT_SELECTED = "(measure = 'pop_hispanic_or_latino' AND year BETWEEN 2013 AND 2019)"

_ZONE_TOTALS = """
zr AS (
    SELECT parcel_id, block_geoid, units, 'bg' AS level, substr(block_geoid, 1, 12) AS zone
    FROM parcels WHERE length(block_geoid) >= 12
    UNION ALL
    SELECT parcel_id, block_geoid, units, 'tract' AS level, substr(block_geoid, 1, 11) AS zone
    FROM parcels WHERE length(block_geoid) >= 11),
zt AS (
    SELECT level, zone, CASE WHEN count(units) = count(*) THEN sum(units) END AS zone_units, count(*) AS n_rows
    FROM zr GROUP BY level, zone),
w AS (
    SELECT zr.parcel_id, zr.block_geoid, zr.level, zr.zone, zr.units, zt.zone_units,
           CASE WHEN zt.zone_units <> 0 THEN zr.units / zt.zone_units END AS weight
    FROM zr JOIN zt USING (level, zone))"""

SCAN_TABLE_SQL = "SELECT * FROM bg_facts"

UNION_TABLES_SQL = """
SELECT 'bg_facts' AS source, * FROM bg_facts
UNION ALL
SELECT 'tract_facts' AS source, * FROM tract_facts"""

PROJECT_RENAME_SQL = "SELECT geoid AS zone, year, measure, value FROM tract_facts"

FILTER_FACTS_SQL = f"SELECT * FROM bg_facts WHERE {_BG_SELECTED}"

FILTER_VALID_GEOID_SQL = "SELECT * FROM parcels WHERE length(block_geoid) >= 12"

GEOID_PREFIX_SQL = """
SELECT DISTINCT block_geoid,
       CASE WHEN length(block_geoid) >= 5 THEN substr(block_geoid, 1, 5) END AS county,
       CASE WHEN length(block_geoid) >= 11 THEN substr(block_geoid, 1, 11) END AS tract,
       CASE WHEN length(block_geoid) >= 12 THEN substr(block_geoid, 1, 12) END AS block_group
FROM parcels WHERE block_geoid IS NOT NULL"""

ZONE_UNIT_TOTALS_SQL = f"WITH {_ZONE_TOTALS} SELECT level, zone, zone_units, n_rows FROM zt"

JOIN_ZONE_TOTALS_SQL = f"""WITH {_ZONE_TOTALS}
SELECT parcel_id, block_geoid, units, zone, zone_units FROM w WHERE level = 'bg'"""

UNIT_SHARE_SQL = f"WITH {_ZONE_TOTALS} SELECT parcel_id, block_geoid, level, zone, units, zone_units, weight FROM w"

JOIN_ZONE_FACTS_SQL = f"""WITH {_ZONE_TOTALS}
SELECT w.parcel_id, w.block_geoid, w.zone, w.weight, f.year, f.measure, f.value
FROM w JOIN (SELECT * FROM bg_facts WHERE {_BG_SELECTED}) f ON w.zone = f.geoid
WHERE w.level = 'bg'"""

APPORTION_VALUE_SQL = f"""WITH {_ZONE_TOTALS}
SELECT w.parcel_id, w.zone, f.year, f.measure, w.weight * f.value AS estimate
FROM w JOIN (SELECT * FROM bg_facts WHERE {_BG_SELECTED}) f ON w.zone = f.geoid
WHERE w.level = 'bg'"""

PARCEL_ESTIMATES_BLOCK_GROUP_SQL = f"""WITH {_ZONE_TOTALS}
SELECT w.parcel_id, w.block_geoid, w.zone, f.year, f.measure, w.weight, w.weight * f.value AS value
FROM w JOIN (SELECT * FROM bg_facts WHERE {_BG_SELECTED}) f ON w.zone = f.geoid
WHERE w.level = 'bg'"""

PARCEL_ESTIMATES_TRACT_SQL = f"""WITH {_ZONE_TOTALS}
SELECT w.parcel_id, w.block_geoid, w.zone, f.year, f.measure, w.weight, w.weight * f.value AS value
FROM w JOIN (SELECT * FROM tract_facts WHERE {_TRACT_SELECTED}) f ON w.zone = f.geoid
WHERE w.level = 'tract'"""

COMBINE_LEVELS_SQL = f"""WITH {_ZONE_TOTALS},
bg AS (SELECT w.parcel_id, w.block_geoid, f.year, f.measure, w.weight * f.value AS value
       FROM w JOIN (SELECT * FROM bg_facts WHERE {_BG_SELECTED}) f ON w.zone = f.geoid WHERE w.level = 'bg'),
tr AS (SELECT w.parcel_id, w.block_geoid, f.year, f.measure, w.weight * f.value AS value
       FROM w JOIN (SELECT * FROM tract_facts WHERE {_TRACT_SELECTED}) f ON w.zone = f.geoid WHERE w.level = 'tract')
SELECT 'bg' AS level, * FROM bg WHERE parcel_id IN (SELECT parcel_id FROM tr)
UNION ALL
SELECT 'tract' AS level, * FROM tr WHERE parcel_id IN (SELECT parcel_id FROM bg)"""

DISTINCT_GEOMETRY_SQL = "SELECT DISTINCT parcel_id, geom_wkt FROM parcels"

DROP_REORDER_SQL = "SELECT region_name, region_ord FROM regions"

SPLIT_MEASURE_YEAR_SQL = """
WITH n AS (SELECT DISTINCT measure || '_' || CAST(year AS VARCHAR) AS name
           FROM (SELECT measure, year FROM bg_facts UNION ALL SELECT measure, year FROM tract_facts))
SELECT name, left(name, length(name) - 5) AS measure, CAST(right(name, 4) AS INTEGER) AS year FROM n"""

LOAD_CENSUS_FACTS_SQL = f"""
SELECT 'bg' AS level, geoid, year, measure, value, loaded_at FROM bg_facts
WHERE {_BG_SELECTED} AND length(geoid) = 12
UNION ALL
SELECT 'tract' AS level, geoid, year, measure, value, loaded_at FROM tract_facts
WHERE {_TRACT_SELECTED} AND length(geoid) = 11"""

FACT_QUALITY_REPORT_SQL = """
WITH f AS (SELECT 'bg' AS level, 12 AS n, * FROM bg_facts
           UNION ALL SELECT 'tract' AS level, 11 AS n, * FROM tract_facts),
base AS (SELECT level, measure, count(*) AS n_rows, count(*) - count(value) AS n_null_value,
                sum(CASE WHEN regexp_full_match(geoid, '[0-9]{' || CAST(n AS VARCHAR) || '}') THEN 0 ELSE 1 END)
                    AS n_bad_geoid,
                min(year) AS min_year, max(year) AS max_year
         FROM f GROUP BY level, measure),
d AS (SELECT level, measure, count(*) AS n_distinct
      FROM (SELECT DISTINCT level, geoid, region_name, year, measure, value, moe, loaded_at FROM f)
      GROUP BY level, measure),
r AS (SELECT level, measure, count(*) AS n_revised_keys
      FROM (SELECT level, measure, geoid, year FROM f GROUP BY ALL HAVING count(DISTINCT loaded_at) >= 2)
      GROUP BY level, measure)
SELECT base.level, base.measure, n_rows, n_null_value, n_rows - n_distinct AS n_repeat_rows,
       coalesce(n_revised_keys, 0) AS n_revised_keys, n_bad_geoid, min_year, max_year
FROM base JOIN d USING (level, measure) LEFT JOIN r USING (level, measure)"""

TRACT_BLOCKGROUP_CONSISTENCY_SQL = """
WITH t AS (SELECT geoid AS tract, year,
                  CASE WHEN count(value) = count(*) THEN sum(value) END AS tract_value
           FROM tract_facts WHERE measure = 'pop_total' GROUP BY 1, 2),
b AS (SELECT substr(geoid, 1, 11) AS tract, year,
             CASE WHEN count(value) = count(*) THEN sum(value) END AS bg_sum
      FROM bg_facts WHERE measure = 'pop_total' GROUP BY 1, 2)
SELECT tract, year, tract_value, bg_sum, bg_sum - tract_value AS diff FROM t JOIN b USING (tract, year)"""

REGION_NAME_RECONCILIATION_SQL = """
WITH l AS (SELECT region_name AS name, count(*) AS n_polygons FROM regions WHERE region_name IS NOT NULL GROUP BY 1),
t AS (SELECT region_name AS name, count(*) AS n_name_rows FROM region_names GROUP BY 1),
b AS (SELECT coalesce(l.name, t.name) AS name, l.n_polygons, t.n_name_rows FROM l FULL JOIN t ON l.name = t.name)
SELECT name,
       CASE WHEN n_polygons IS NOT NULL AND n_name_rows IS NOT NULL THEN 'matched'
            WHEN n_polygons IS NOT NULL AND lower(trim(name)) IN (SELECT lower(trim(name)) FROM t) THEN 'near_miss'
            WHEN n_name_rows IS NOT NULL AND lower(trim(name)) IN (SELECT lower(trim(name)) FROM l) THEN 'near_miss'
            WHEN n_polygons IS NOT NULL THEN 'only_in_layer'
            ELSE 'only_in_names' END AS status,
       coalesce(n_polygons, 0) AS n_polygons, coalesce(n_name_rows, 0) AS n_name_rows
FROM b
UNION ALL
SELECT NULL AS name, 'null_name' AS status, count(*) AS n_polygons, 0 AS n_name_rows
FROM regions WHERE region_name IS NULL HAVING count(*) > 0"""

DERIVE_FILE_NAMES_SQL = """
SELECT file_name, coalesce(ends_with(file_name, '.csv.xz'), false) AS valid,
       CASE WHEN ends_with(file_name, '.csv.xz') THEN left(file_name, length(file_name) - 7) END AS stem,
       CASE WHEN ends_with(file_name, '.csv.xz') THEN left(file_name, length(file_name) - 7) || '.csv' END AS csv_name,
       CASE WHEN ends_with(file_name, '.csv.xz') THEN left(file_name, length(file_name) - 7) || '_metadata.json' END
           AS metadata_name
FROM (SELECT DISTINCT file_name FROM file_uploads)"""

_CURRENT_FILES = """
u AS (SELECT DISTINCT ON (upload_id) * FROM file_uploads ORDER BY upload_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset_doi, file_name
                                        ORDER BY uploaded_at DESC, upload_id DESC) AS rn,
                  count(*) OVER (PARTITION BY dataset_doi, file_name) AS n_uploads
           FROM u)"""

LIST_DATA_FILES_SQL = f"""WITH {_CURRENT_FILES}
SELECT dataset_doi, file_name, upload_id, uploaded_at, octet_length(content) AS size, n_uploads
FROM ranked WHERE rn = 1"""

PUBLISH_UPSERT_SQL = """
WITH u AS (SELECT DISTINCT ON (upload_id) * FROM file_uploads ORDER BY upload_id),
e AS (SELECT dataset_doi, file_name, arg_max(upload_id, (uploaded_at, upload_id)) AS e_id
      FROM u WHERE uploaded_at < TIMESTAMPTZ '2019-01-01 00:00:00+00' GROUP BY 1, 2),
i AS (SELECT dataset_doi, file_name, arg_max(upload_id, (uploaded_at, upload_id)) AS i_id
      FROM u WHERE uploaded_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00' GROUP BY 1, 2)
SELECT coalesce(e.dataset_doi, i.dataset_doi) AS dataset_doi, coalesce(e.file_name, i.file_name) AS file_name,
       CASE WHEN e_id IS NOT NULL AND i_id IS NOT NULL THEN 'update' WHEN i_id IS NOT NULL THEN 'add'
            ELSE 'keep' END AS action,
       coalesce(i_id, e_id) AS upload_id
FROM e FULL JOIN i ON e.dataset_doi = i.dataset_doi AND e.file_name = i.file_name"""

FACT_REVISIONS_LATEST_SQL = """
WITH f AS (
    SELECT 'bg' AS level, geoid, year, measure, value, moe, loaded_at FROM bg_facts
    UNION ALL
    SELECT 'tract' AS level, geoid, year, measure, value, moe, loaded_at FROM tract_facts),
k AS (
    SELECT level, geoid, year, measure, max(loaded_at) AS loaded_at, count(DISTINCT loaded_at) AS n_versions
    FROM f GROUP BY level, geoid, year, measure)
SELECT k.level, k.geoid, k.year, k.measure, max(f.value) AS value, max(f.moe) AS moe, k.loaded_at,
       CAST(k.n_versions AS INTEGER) AS n_versions
FROM k JOIN f USING (level, geoid, year, measure, loaded_at)
GROUP BY k.level, k.geoid, k.year, k.measure, k.loaded_at, k.n_versions"""

PARCEL_SNAPSHOT_UPSERT_SQL = """
SELECT parcel_id, block_geoid, units, land_use, situs_address, geom_wkt, srid, updated_at,
       CAST(n_records AS INTEGER) AS n_records
FROM (SELECT *, row_number() OVER (PARTITION BY parcel_id
                                   ORDER BY updated_at DESC, block_geoid ASC NULLS LAST,
                                            geom_wkt ASC NULLS LAST, units ASC NULLS LAST,
                                            land_use ASC NULLS LAST, situs_address ASC NULLS LAST,
                                            srid ASC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY parcel_id) AS n_records
      FROM parcels)
WHERE rn = 1"""
