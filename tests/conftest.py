import os
import sys
import tempfile
from functools import lru_cache

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(sf: str) -> str:
    """Folder of test tables; "filled" is a copy of sf0.001 without missing units and values."""
    return filled_tables() if sf == "filled" else os.path.join(os.environ["TEST_DATA_DIR"], sf)


@lru_cache
def filled_tables() -> str:
    """One missing number spoils a region's sums, so only filled-in (made-up) numbers test the arithmetic."""
    import duckdb

    source, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="dasymetry-filled-")
    columns = {"parcels": "REPLACE (coalesce(units, 2.0) AS units)",
               "bg_facts": "REPLACE (coalesce(value, 30.0) AS value)",
               "tract_facts": "REPLACE (coalesce(value, 90.0) AS value)"}
    for table in ("parcels", "bg_facts", "tract_facts", "regions", "region_names", "file_uploads", "dataset_metadata"):
        duckdb.sql(f"COPY (SELECT * {columns.get(table, '')} FROM '{source}/{table}.parquet') "
                   f"TO '{out}/{table}.parquet' (FORMAT parquet)")
    return out


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (SparkSession.builder.master("local[*]").appName("dasymetry-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dasymetry-test-"))
    yield s
    s.stop()
