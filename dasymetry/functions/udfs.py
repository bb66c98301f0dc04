"""Arrow-batched pandas UDFs over the geometry helpers.

Spark hands each task whole Arrow batches; the helpers loop over the rows
of a batch in the Python worker. Region shapes, which repeat across many
candidate pairs, are parsed once per worker and kept in a bounded cache.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dasymetry.functions import shapes as S

PARCEL_GEOMETRY_TYPE = (
    "struct<status:string, kind:string, n_parts:int, n_vertices:int, open_ring:boolean, "
    "min_x:double, min_y:double, max_x:double, max_y:double>"
)

_UDFS: dict = {}


def _udf(name, fn, return_type, nondeterministic=False):
    """Wrap `fn` as a pandas UDF on first use (a session must exist by then).

    A nondeterministic mark keeps the optimizer from copying the call into a
    pushed-down filter; the results are still pure functions of the input.
    """
    from pyspark.sql import SparkSession

    from dasymetry.session import ship_package

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)
    u = _UDFS.get(name)
    if u is None:
        u = F.pandas_udf(fn, return_type)
        if nondeterministic:
            u = u.asNondeterministic()
        _UDFS[name] = u
    return u


_CACHE: dict = {}
_CACHE_LIMIT = 50_000


def _shape_from_json(text):
    shape = _CACHE.get(text)
    if shape is None:
        parts = S.parse_coords_json(text)
        if parts is None:
            return None
        if len(_CACHE) >= _CACHE_LIMIT:
            _CACHE.clear()
        shape = _CACHE[text] = S.Shape(parts)
    return shape


def _parcel_row(text):
    status, kind, parts = S.parse_wkt(text)
    if status != "ok":
        return (status, None, None, None, None, None, None, None, None)
    x0, y0, x1, y1 = S.bbox(parts)
    return (status, kind, len(parts), S.n_vertices(parts), kind != "point" and S.has_open_ring(parts), x0, y0, x1, y1)


def _parcel_geometry(wkt: pd.Series) -> pd.DataFrame:
    rows = [_parcel_row(t) for t in wkt.tolist()]
    return pd.DataFrame(rows, columns=["status", "kind", "n_parts", "n_vertices", "open_ring",
                                       "min_x", "min_y", "max_x", "max_y"]).astype(
        {"n_parts": "Int32", "n_vertices": "Int32", "open_ring": "boolean"})


def parcel_geometry(wkt: Column) -> Column:
    """Parse status, kind, counts, open-ring flag and box of parcel WKT, as one struct."""
    return _udf("parcel_geometry", _parcel_geometry, PARCEL_GEOMETRY_TYPE, nondeterministic=True)(wkt)


def _outlines(texts: pa.Array) -> pa.Array:
    """Kind and coordinates of WKT texts; nested lists are put together from flat ones, which is much faster."""
    kinds, numbers, vertices, rings, parts, shapes = [], [], 0, [0], [0], [0]
    for text in texts.to_pylist():
        _, kind, shape = S.parse_wkt(text)
        kinds.append(kind)
        for part in shape or ():
            for ring in part:
                for vertex in ring:
                    numbers += vertex
                vertices += len(ring)
                rings.append(vertices)
            parts.append(len(rings) - 1)
        shapes.append(len(parts) - 1)
    coords = pa.array(numbers, pa.float64())
    for ends in (range(0, 2 * vertices + 1, 2), rings, parts):
        coords = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), coords)
    missing = pa.array([kind is None for kind in kinds], pa.bool_())
    coords = pa.ListArray.from_arrays(pa.array(shapes, pa.int32()), coords, mask=missing)
    return pa.StructArray.from_arrays([pa.array(kinds, pa.string()), coords], ["kind", "coords"])


def parcel_outline(wkt: Column) -> Column:
    """struct<kind, coords> of parcel WKT: parts, rings and [x, y] vertices as written; NULLs if unusable.

    Put it in a column of its own and use that: every mention of the call reads the text again.
    """
    from pyspark.sql import SparkSession

    from dasymetry.session import ship_package

    ship_package(SparkSession.getActiveSession())

    outline = F.arrow_udf(_outlines, "struct<kind:string, coords:array<array<array<array<double>>>>>")
    # Marked so that the optimizer does not copy the call into filters; the result depends on the text alone.
    return outline.asNondeterministic()(wkt)


def _pair_relation(a_json, b_json):
    a, b = _shape_from_json(a_json), _shape_from_json(b_json)
    if a is None or b is None or not S.shapes_meet(a, b):
        return None
    return "overlap" if S.interiors_overlap(a, b) else "touch"


def _region_pair_relation(a_json: pd.Series, b_json: pd.Series) -> pd.Series:
    return pd.Series([_pair_relation(a, b) for a, b in zip(a_json.tolist(), b_json.tolist())], dtype=object)


def region_pair_relation(a_json: Column, b_json: Column) -> Column:
    """'overlap', 'touch' or NULL (the shapes do not meet) for two coords JSON texts."""
    return _udf("region_pair_relation", _region_pair_relation, "string")(a_json, b_json)
