"""Tables stored as folders of part files, labels for absent measures, and exported names."""

from dasymetry.config import DEFAULT_CONFIG
from dasymetry.plans import jobs, publishing
from dasymetry.sources.tables import read_table
from tests.conftest import data_dir


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_every_configured_measure_has_a_label(spark, tmp_path):
    for name in ("bg_facts", "tract_facts"):
        read_table(spark, data_dir("sf0.001"), name).where("measure <> 'pop_white'").write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r["measure"]: r for r in jobs.measure_labels(spark, str(tmp_path)).collect()}
    assert len(got) == 25 and sum(r["measure_type"] == "count" for r in got.values()) == len(DEFAULT_CONFIG.count_measures())
    assert {m for m, r in got.items() if not r["in_facts"]} == {"pop_white", "perc_white"}


def test_exported_names_stay_apart():
    names = ["doi:10.1/AB", "doi:10.1_AB", "a/b.csv", "a_b.csv", "a%2Fb.csv"]
    assert len({publishing.path_name(n) for n in names}) == len(names)
    assert not any("/" in publishing.path_name(n) for n in names)
