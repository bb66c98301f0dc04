import json

import pytest
from pyspark.sql import functions as F

from dasymetry.functions.projections import LambertConic
from dasymetry.sources.layer_file import read_layer_file


def test_published_control_point(spark):
    # The worked example of the projection in the EPSG guidance notes: Texas South Central, Clarke 1866, US survey feet.
    foot = 1200 / 3937
    texas = LambertConic((28 + 23 / 60, 30 + 17 / 60), (27 + 50 / 60, -99.0), 2_000_000 * foot, 0, foot, 6378206.4, 294.9786982)
    lon, lat = spark.range(1).select(texas.lonlat(F.array(F.lit(2963503.91), F.lit(254759.80)))).first()[0]
    assert lon == pytest.approx(-96, abs=1e-7) and lat == pytest.approx(28.5, abs=1e-7)  # a centimetre


def test_features_keep_file_order(spark, tmp_path):
    square = [[[0, 0], [1, 0], [1, 1], [0, 0]]]
    features = [{"type": "Feature", "properties": {"region_name": name}, "geometry": geometry} for name, geometry in [
        ("b", {"type": "Polygon", "coordinates": square}), (None, None), ("a", {"type": "MultiPolygon", "coordinates": [square]}),
        ("c", {"type": "Point", "coordinates": [1, 2]})]]
    (tmp_path / "layer.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": features}, indent=1))
    got = sorted(map(tuple, read_layer_file(spark, str(tmp_path / "layer.geojson")).select("region_ord", "region_name", "coords").collect()))
    assert got == [(0, "b", [square]), (1, None, None), (2, "a", [square]), (3, "c", None)]
    (tmp_path / "not.geojson").write_text("{}")
    with pytest.raises(ValueError, match="FeatureCollection"):
        read_layer_file(spark, str(tmp_path / "not.geojson"))
