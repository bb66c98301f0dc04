"""Geometry as plain Spark columns.

A geometry is `coords: array<array<array<array<double>>>>` (parts -> rings ->
vertices -> [x, y]); rings are closed and each part's shell comes first.
Reading, projecting and measuring shapes and testing whether they meet are all
column expressions, so a spatial join runs inside Spark's own tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from dasymetry.functions.columns import once

COORDS_TYPE = "array<array<array<array<double>>>>"

# Spherical Web Mercator radius (metres), as used by EPSG:3857.
MERCATOR_RADIUS = 6378137.0
# Mean earth radius (metres) used for areas on the sphere.
AREA_RADIUS = 6371010.0

# ---------------------------------------------------------------- parsing

def geojson_kind(geojson: Column) -> Column:
    """'polygon' or 'multipolygon' for a readable GeoJSON geometry, else NULL."""
    t = F.get_json_object(geojson, "$.type")
    return F.when(geojson_coords(geojson).isNotNull(),
                  F.when(t == "Polygon", "polygon").when(t == "MultiPolygon", "multipolygon"))


def geojson_coords(geojson: Column) -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon into the coords array (NULL if unreadable)."""
    return polygon_coords(F.get_json_object(geojson, "$.type"), F.get_json_object(geojson, "$.coordinates"))


def polygon_coords(t: Column, raw: Column) -> Column:
    """The coords array from a GeoJSON geometry's type and the text of its coordinates."""
    text = F.when(t == "Polygon", F.concat(F.lit("["), raw, F.lit("]"))).when(t == "MultiPolygon", raw)
    parsed = F.from_json(text, COORDS_TYPE)
    ok = (F.size(parsed) > 0) & F.forall(
        parsed, lambda p: (F.size(p) > 0) & F.forall(
            p, lambda r: (F.size(r) > 0) & F.forall(r, lambda v: F.size(v) >= 2)))
    return F.when(ok, parsed)


# ------------------------------------------------------------- projection

def mercator_to_lonlat(coords: Column, radius: float = MERCATOR_RADIUS) -> Column:
    """Inverse spherical Web Mercator: metres -> lon/lat degrees, no datum shift."""
    def vertex(v):
        x, y = v[0], v[1]
        lon = F.degrees(x / F.lit(radius))
        lat = F.degrees(F.lit(2.0) * F.atan(F.exp(y / F.lit(radius))) - F.lit(math.pi / 2))
        return F.array(lon, lat)
    return F.transform(coords, lambda p: F.transform(p, lambda r: F.transform(r, vertex)))


# ---------------------------------------------------------------- measures

def _all_vertices(coords: Column) -> Column:
    return F.flatten(F.flatten(coords))


def n_parts(coords: Column) -> Column:
    return F.size(coords)


def n_holes(coords: Column) -> Column:
    return F.aggregate(coords, F.lit(0), lambda acc, p: acc + F.size(p) - 1)


def n_vertices(coords: Column) -> Column:
    return F.aggregate(coords, F.lit(0), lambda acc, p: acc + F.aggregate(p, F.lit(0), lambda a2, r: a2 + F.size(r)))


def bbox(coords: Column) -> dict[str, Column]:
    verts = _all_vertices(coords)
    xs = F.transform(verts, lambda v: v[0])
    ys = F.transform(verts, lambda v: v[1])
    return {"min_x": F.array_min(xs), "min_y": F.array_min(ys),
            "max_x": F.array_max(xs), "max_y": F.array_max(ys)}


def has_open_ring(coords: Column) -> Column:
    """True when some ring is not closed or has fewer than 4 vertices."""
    return F.exists(coords, lambda p: F.exists(
        p, lambda r: (F.size(r) < 4) | (r[0][0] != r[F.size(r) - 1][0]) | (r[0][1] != r[F.size(r) - 1][1])))


def _ring_sphere_excess(ring: Column) -> Column:
    """Signed spherical excess of a lon/lat ring with great-circle edges (radians).

    Sums, edge by edge, 2 * atan2(tan(dlon / 2) * (t1 + t2), 1 + t1 * t2)
    with t = tan(lat / 2): the signed area between the edge and the pole.
    """
    n = F.size(ring)
    starts = F.slice(ring, 1, F.greatest(n - 1, F.lit(0)))
    ends = F.slice(ring, 2, F.greatest(n - 1, F.lit(0)))

    def term(a, b):
        t1 = F.tan(F.radians(a[1]) / 2)
        t2 = F.tan(F.radians(b[1]) / 2)
        dlon = F.radians(b[0] - a[0])
        return F.lit(2.0) * F.atan2(F.tan(dlon / 2) * (t1 + t2), F.lit(1.0) + t1 * t2)

    terms = F.zip_with(starts, ends, term)
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def sphere_area(coords: Column, radius: float = AREA_RADIUS) -> Column:
    """Area in square metres of lon/lat polygons on a sphere.

    Shells add, holes subtract, parts add; ring orientation is ignored.
    """
    def part_area(p):
        shell = F.abs(_ring_sphere_excess(p[0]))
        holes = F.aggregate(F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))), F.lit(0.0),
                            lambda acc, r: acc + F.abs(_ring_sphere_excess(r)))
        return shell - holes
    return F.aggregate(coords, F.lit(0.0), lambda acc, p: acc + part_area(p)) * F.lit(radius * radius)


# -------------------------------------------------------------- intersection

def edges(part: Column) -> Column:
    """Edges (ax, ay, bx, by) of all rings of a part; a ring of one vertex is one edge of no length."""
    def ring_edges(ring: Column) -> Column:
        ends = F.slice(ring, F.least(F.size(ring), F.lit(2)), F.size(ring))
        return F.transform(ends, lambda b, k: F.struct(
            ring[k][0].alias("ax"), ring[k][1].alias("ay"), b[0].alias("bx"), b[1].alias("by")))

    return F.flatten(F.transform(part, ring_edges))


def crosses_ray(edge: Column, x: Column, y: Column) -> Column:
    """The edge crosses the ray from (x, y) to the right. A point is inside a part if an odd number of edges do."""
    here, there = (x - edge["ax"]) * (edge["by"] - edge["ay"]), (edge["bx"] - edge["ax"]) * (y - edge["ay"])
    return ((edge["ay"] > y) != (edge["by"] > y)) & F.when(edge["by"] > edge["ay"], here < there).otherwise(here > there)


def is_inside(part_edges: Column, x: Column, y: Column) -> Column:
    """Even-odd rule: holes are outside."""
    return F.size(F.filter(part_edges, lambda e: crosses_ray(e, x, y))) % 2 == 1


def edges_meet(e: Column, f: Column) -> Column:
    """Closed edges share a point: they cross, touch or lie on each other."""
    def side(edge: Column, x: Column, y: Column) -> Column:
        return (edge["bx"] - edge["ax"]) * (y - edge["ay"]) - (edge["by"] - edge["ay"]) * (x - edge["ax"])

    def within(low: Column, value: Column, high: Column) -> Column:
        return (value >= F.least(low, high)) & (value <= F.greatest(low, high))

    def touches(edge: Column, turn: Column, x: Column, y: Column) -> Column:
        return (turn == 0) & within(edge["ax"], x, edge["bx"]) & within(edge["ay"], y, edge["by"])

    def by_turns(t: Column) -> Column:
        return ((F.signum(t["a"]) * F.signum(t["b"]) < 0) & (F.signum(t["c"]) * F.signum(t["d"]) < 0)) \
            | touches(e, t["a"], f["ax"], f["ay"]) | touches(e, t["b"], f["bx"], f["by"]) \
            | touches(f, t["c"], e["ax"], e["ay"]) | touches(f, t["d"], e["bx"], e["by"])

    turns = F.struct(side(e, f["ax"], f["ay"]).alias("a"), side(e, f["bx"], f["by"]).alias("b"),
                     side(f, e["ax"], e["ay"]).alias("c"), side(f, e["bx"], e["by"]).alias("d"))
    near = (F.least(e["ax"], e["bx"]) <= F.greatest(f["ax"], f["bx"])) & (F.greatest(e["ax"], e["bx"]) >= F.least(f["ax"], f["bx"])) \
        & (F.least(e["ay"], e["by"]) <= F.greatest(f["ay"], f["by"])) & (F.greatest(e["ay"], e["by"]) >= F.least(f["ay"], f["by"]))
    return near & once(turns, by_turns)
