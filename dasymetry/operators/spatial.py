"""Distributed spatial join of parcels and neighbourhood polygons.

Spark has no spatial index, and a bare box predicate plans as a nested-loop
join. The region layer is therefore turned into a table of grid cells, its cover:
for each cell, the regions that hold it whole and those with an edge near it,
with just these edges. A parcel is looked up by cell, an equi-join. In a cell
that lies inside a region the join alone decides; only near an edge are shapes
compared, by column expressions, so no row leaves Spark's own tasks.

Two plans, chosen after measuring the layer:

* Small layer (a cover within MAX_BROADCAST_EDGES): the cover has several levels of ever larger
  cells, up to one cell for the whole layer. Each parcel is looked up once, in
  the smallest cell that holds it whole. The cover is broadcast, so no parcel row
  is shuffled and a hot block costs nothing extra.
* Any other layer: parcels are copied into all cells they touch and shuffled by
  cell. Cells with more than a task's share of parcels are dealt over several
  tasks, and what a parcel meets in its cells is put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dasymetry.functions import geometry as G
from dasymetry.functions.columns import once, strict_sum
from dasymetry.functions.udfs import parcel_geometry, parcel_outline, region_pair_relation
from dasymetry.session import job_dir, spread_over_cores
from dasymetry.sources import sinks

PARCEL_KEY = ["parcel_id", "block_geoid", "geom_wkt"]

# Smallest grid cells across a middling region, and how much larger the cells of the next level are.
CELLS_ACROSS, LEVEL_STEP = 16, 4
# The cover is sent to every executor if it cannot hold more edges than this, at about 50 bytes each.
# The bound counts every edge of a region in every cell of its box; real covers hold a small part of that.
MAX_BROADCAST_EDGES = 4_000_000
# Parcel rows of one grid cell that one shuffled join task takes; a denser cell is salted.
CELL_ROWS_PER_TASK = 1_000_000


#: Coordinate systems of the stored layers: degrees for parcels, Web Mercator metres for regions.
PARCEL_SRID, REGION_SRID = 4326, 3857


def check_region_reference(regions: DataFrame) -> DataFrame:
    """`regions`, or an error if a row is in another coordinate system than REGION_SRID."""
    other = regions.where(~F.col("srid").eqNullSafe(F.lit(REGION_SRID))).select("srid").first()
    if other is not None:
        raise ValueError(f"regions must have srid {REGION_SRID}, found {other['srid']}")
    return regions


def without_foreign_outlines(parcels: DataFrame) -> DataFrame:
    """`parcels` with a NULL outline where the coordinate system is not PARCEL_SRID.

    Such rows cannot be placed, but their units still count in their zone.
    """
    return parcels.withColumn("geom_wkt", F.when(F.col("srid") == PARCEL_SRID, F.col("geom_wkt")))


def region_layer(regions: DataFrame, source: str = "mercator") -> DataFrame:
    """Boundary layer converted to lon/lat, with boxes, counts and areas.

    Columns: region_ord, region_name, geom_kind, coords, coords_json, min_x,
    min_y, max_x, max_y, n_parts, n_holes, n_vertices, area_m2. Rows whose
    GeoJSON cannot be read keep NULL geometry columns. A layer that has its
    outlines in `coords`, as one read from a file, is taken as it is.
    """
    if "coords" in regions.columns:
        return _measured(regions.select("region_ord", "region_name", F.when(F.col("coords").isNotNull(), F.when(
            F.size("coords") > 1, "multipolygon").otherwise("polygon")).alias("geom_kind"), "coords"))
    parsed = G.geojson_coords(F.col("geom_geojson"))
    coords = G.mercator_to_lonlat(parsed) if source == "mercator" else parsed
    base = regions.select("region_ord", "region_name", G.geojson_kind(F.col("geom_geojson")).alias("geom_kind"),
                          coords.alias("coords"))
    return _measured(base)


def _measured(base: DataFrame) -> DataFrame:
    """Outlines with their boxes, counts and areas."""
    box = G.bbox(F.col("coords"))
    return base.select(
        "region_ord", "region_name", "geom_kind", "coords",
        F.to_json("coords").alias("coords_json"),
        *[v.alias(k) for k, v in box.items()],
        G.n_parts(F.col("coords")).alias("n_parts"),
        G.n_holes(F.col("coords")).alias("n_holes"),
        G.n_vertices(F.col("coords")).alias("n_vertices"),
        G.sphere_area(F.col("coords")).alias("area_m2"),
    )


def with_parcel_geometry(df: DataFrame, wkt_col: str = "geom_wkt") -> DataFrame:
    """Adds `g`: parse status, kind, part and vertex counts, open-ring flag and box of the WKT."""
    return df.withColumn("g", parcel_geometry(F.col(wkt_col)))


def layer_stats(layer: DataFrame) -> dict:
    """Row and distinct-position counts of a region layer, its box and the sizes of its regions (one small job)."""
    width, height, n = F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"), F.col("n_vertices")
    return layer.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("region_ord").alias("n_ord"),
                     F.percentile_approx(F.greatest(width, height), 0.5).alias("extent"), F.min("min_x").alias("min_x"),
                     F.min("min_y").alias("min_y"), F.max("max_x").alias("max_x"), F.max("max_y").alias("max_y"),
                     F.sum(n).alias("edges"), F.sum(n * (width + height)).alias("edge_widths"),
                     F.sum(n * width * height).alias("edge_areas")).first().asDict()


def _most_edges(stats: dict, size: float) -> float:
    """Edges in the cover if every edge of a region were in every cell of its box."""
    return stats["edge_areas"] / size ** 2 + 2 * stats["edge_widths"] / size + 4 * stats["edges"]


def check_unique_order(stats: dict) -> None:
    if stats["n"] != stats["n_ord"]:
        raise ValueError("region_ord repeats in the boundary layer; layer order must be unique")


def _cell(value: Column, size: float | Column) -> Column:
    return F.floor(value / (F.lit(size) if isinstance(size, float) else size))


def _kept(value: Column) -> Column:
    """`value` from a generator, which the optimizer does not copy into the filters that follow."""
    return F.explode(F.array(value))


def region_cover(layer: DataFrame, sizes: list[float]) -> DataFrame:
    """(level, cx, cy, near): for every grid cell that a region may reach, the region parts there.

    `near` has region_ord, region_name, `inside` (the part holds the whole
    cell), `anchor` (a vertex of the part) and the edges that shapes in the
    cell may meet or that a ray from the cell to the right may cross. A cell of
    infinite size, (0, 0), holds the whole layer.
    """
    def ends(a: str, b: str, least, pick) -> Column:
        return pick(F.transform("edges", lambda e: least(e[a], e[b])))

    parts = layer.where(F.col("coords").isNotNull()).select("region_ord", "region_name", F.explode("coords").alias("part")).select(
        "region_ord", "region_name", G.edges(F.col("part")).alias("edges"), F.col("part")[0][0].alias("anchor"))
    boxed = parts.select("*", F.posexplode(F.array(*map(F.lit, sizes))).alias("level", "size"), *(
        ends(f"a{axis}", f"b{axis}", least, pick).alias(f"{name}_{axis}") for axis in "xy"
        for name, least, pick in (("min", F.least, F.array_min), ("max", F.greatest, F.array_max))))
    size, cx, cy = F.col("size"), F.col("cx"), F.col("cy")
    near = F.filter("edges", lambda e: (_cell(F.least(e["ay"], e["by"]), size) <= cy) & (_cell(F.greatest(e["ay"], e["by"]), size) >= cy)
                    & (_cell(F.greatest(e["ax"], e["bx"]), size) >= cx))
    cells = boxed.withColumn("cx", F.explode(F.sequence(_cell(F.col("min_x"), size), _cell(F.col("max_x"), size)))).withColumn(
        "cy", F.explode(F.sequence(_cell(F.col("min_y"), size), _cell(F.col("max_y"), size)))).withColumn("edges", near)
    on_edge = F.exists("edges", lambda e: _cell(F.least(e["ax"], e["bx"]), size) <= cx)
    status = F.when(on_edge, "edge").when(G.is_inside(F.col("edges"), (cx + 0.5) * size, (cy + 0.5) * size), "inside")
    region = F.struct("region_ord", "region_name", (F.col("status") == "inside").alias("inside"), "anchor",
                      F.when(F.col("status") == "edge", F.col("edges")).otherwise(F.slice("edges", 1, 0)).alias("edges"))
    return cells.withColumn("status", status).groupBy("level", "cx", "cy").agg(
        F.collect_list(F.when(F.col("status").isNotNull(), region)).alias("near"))


def _met(coords: Column, box: Column, near: Column, in_cell=lambda vertex: F.lit(True)) -> Column:
    """(region_ord, region_name) of the regions near a cell that share a point with a shape, in layer order.

    Either edges meet, or a part of one shape lies inside the other, which one
    of its vertices decides. `in_cell` tells whether a vertex lies in the cell.
    """
    def in_box(e: Column) -> Column:
        return (F.least(e["ax"], e["bx"]) <= box["max_x"]) & (F.greatest(e["ax"], e["bx"]) >= box["min_x"]) \
            & (F.least(e["ay"], e["by"]) <= box["max_y"]) & (F.greatest(e["ay"], e["by"]) >= box["min_y"])

    def meets(region: Column, parts: Column) -> Column:
        return F.when(region["inside"], F.exists(coords, lambda part: in_cell(part[0][0]))).otherwise(
            F.exists(F.filter(region["edges"], in_box), lambda e: F.exists(parts, lambda part: F.exists(part, lambda f: G.edges_meet(e, f))))
            | F.exists(coords, lambda part: in_cell(part[0][0]) & G.is_inside(region["edges"], part[0][0][0], part[0][0][1]))
            | F.exists(parts, lambda part: G.is_inside(part, region["anchor"][0], region["anchor"][1])))

    compared = once(F.transform(coords, G.edges), lambda parts: F.filter(near, lambda region: meets(region, parts)))
    # Most cells lie inside their regions; there, nothing has to be compared.
    found = F.when(F.exists(near, lambda region: ~region["inside"]), compared).otherwise(
        F.filter(near, lambda region: F.exists(coords, lambda part: in_cell(part[0][0]))))
    return F.array_sort(F.array_distinct(F.transform(found, lambda r: F.struct(r["region_ord"], r["region_name"]))))


def with_regions(rows: DataFrame, layer: DataFrame, cell_size: float | None = None) -> DataFrame:
    """`rows` with `hits`: every region (region_ord, region_name) that shares a point with the row's shape, in layer order.

    The shape is the column `coords` if there is one, else the outline that
    `geom_wkt` describes. Rows without a usable shape meet nothing.
    `cell_size` is the edge of the smallest cells; by default it follows the layer.
    """
    stats = layer_stats(layer)
    check_unique_order(stats)
    columns = [c for c in rows.columns if c != "coords"]
    if "coords" not in rows.columns:
        rows = rows.withColumn("coords", parcel_outline(F.col("geom_wkt"))["coords"])
    nothing = F.array().cast("array<struct<region_ord:bigint,region_name:string>>")
    if stats["extent"] is None:
        return rows.select(*columns, nothing.alias("hits"))
    sizes = [float(cell_size or max(stats["extent"] / CELLS_ACROSS, 1e-9))]
    boxed = rows.withColumn("_box", F.struct(*(v.alias(k) for k, v in G.bbox(F.col("coords")).items())))
    if _most_edges(stats, sizes[0]) > MAX_BROADCAST_EDGES:
        return _through_all_cells(boxed, columns, region_cover(layer, sizes).drop("level"), sizes[0], stats)
    while sizes[-1] * LEVEL_STEP < max(stats["max_x"] - stats["min_x"], stats["max_y"] - stats["min_y"]):
        sizes.append(sizes[-1] * LEVEL_STEP)
    sizes.append(float("inf"))

    place = None
    for level, size in reversed(list(enumerate(sizes))):
        here = F.struct(F.lit(level).alias("level"), *(_cell(F.col(f"_box.min_{axis}"), size).alias(f"c{axis}") for axis in "xy"))
        whole = [_cell(F.col(f"_box.min_{axis}"), size) == _cell(F.col(f"_box.max_{axis}"), size) for axis in "xy"]
        place = here if place is None else F.when(whole[0] & whole[1], here).otherwise(place)
    cover = region_cover(layer, sizes).select(F.struct("level", "cx", "cy").alias("_place"), "near")
    return boxed.withColumn("_place", place).join(F.broadcast(cover), "_place", "left").select(
        *columns, _kept(F.coalesce(_met(F.col("coords"), F.col("_box"), F.col("near")), nothing)).alias("hits"))


def _through_all_cells(boxed: DataFrame, columns: list[str], cover: DataFrame, size: float, stats: dict) -> DataFrame:
    """`with_regions` for a cover of any size: shapes meet it in each of their cells."""
    # Stored, so that outlines are read once and row numbers stay the same.
    rows = sinks.save_and_read(boxed.withColumn("_row", F.monotonically_increasing_id()), job_dir(boxed.sparkSession, "shapes"))

    def cells(axis: str) -> Column:
        # Only cells of the layer count, so a mistyped vertex far away costs nothing.
        low = F.greatest(_cell(F.col(f"_box.min_{axis}"), size), _cell(F.lit(stats[f"min_{axis}"]), size))
        high = F.least(_cell(F.col(f"_box.max_{axis}"), size), _cell(F.lit(stats[f"max_{axis}"]), size))
        return F.explode(F.when(low <= high, F.sequence(low, high)))

    spots = rows.select("_row", "coords", "_box").withColumn("cx", cells("x")).withColumn("cy", cells("y"))
    spots, cover = _salt_hot_cells(spots, cover)

    def in_cell(vertex: Column) -> Column:
        return (_cell(vertex[0], size) == F.col("cx")) & (_cell(vertex[1], size) == F.col("cy"))

    found = spots.join(cover, ["cx", "cy", "_salt"]).select("_row", F.explode(_met(F.col("coords"), F.col("_box"), F.col("near"), in_cell)).alias("hit"))
    hits = found.groupBy("_row").agg(F.array_sort(F.collect_set("hit")).alias("hits"))
    return rows.join(hits, "_row", "left").select(*columns, F.coalesce("hits", F.array().cast(hits.schema["hits"].dataType)).alias("hits"))


def _salt_hot_cells(spots: DataFrame, cover: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split grid cells holding more than CELL_ROWS_PER_TASK shapes over several join buckets.

    At most (shapes in cells / CELL_ROWS_PER_TASK) cells qualify, so that list
    is broadcast. A hot cell's shapes are dealt over its buckets, and its one
    cover row is copied into every bucket.
    """
    per_task = CELL_ROWS_PER_TASK
    hot = F.broadcast(spots.groupBy("cx", "cy").count().where(F.col("count") > per_task)
                      .select("cx", "cy", F.ceil(F.col("count") / per_task).cast("int").alias("_n_salt")))
    n = F.coalesce(F.col("_n_salt"), F.lit(1))
    return (spots.join(hot, ["cx", "cy"], "left").withColumn("_salt", F.pmod(F.xxhash64("_row"), n).cast("int")).drop("_n_salt"),
            cover.join(hot, ["cx", "cy"], "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), n - 1))).drop("_n_salt"))


def spatial_join_intersects(parcels: DataFrame, layer: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Distinct (region, parcel shape) pairs whose closed shapes share at least one point."""
    keys = parcels.select(*PARCEL_KEY).where(F.col("geom_wkt").isNotNull()).distinct()
    return with_regions(keys, layer, cell_size).select(F.explode("hits").alias("hit"), *PARCEL_KEY).select("hit.*", *PARCEL_KEY)


def assign_region(parcels: DataFrame, layer: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Each distinct parcel shape's region, the meeting polygon latest in layer order, with its units and row count.

    Keeps that polygon's name even when it is NULL (a later unnamed polygon
    still wins the parcel). n_matches counts the polygons the shape meets;
    shapes that meet none are left out.
    """
    keyed = parcels.where(F.col("geom_wkt").isNotNull()).groupBy(*PARCEL_KEY).agg(
        strict_sum("units").alias("units"), F.count(F.lit(1)).alias("n_rows"))
    return with_regions(keyed, layer, cell_size).where(F.size("hits") > 0).select(
        *PARCEL_KEY, F.element_at("hits", -1)["region_ord"].alias("region_ord"), F.element_at("hits", -1)["region_name"].alias("region_name"),
        F.size("hits").alias("n_matches"), "units", "n_rows")


def located_rows(parcels: DataFrame, layer: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Every parcel row with `region_name`, the name of its region; NULL without a named region.

    Repeated rows are tested again instead of being shuffled together first.
    """
    shape = ["coords"] if "coords" in parcels.columns else []
    rows = spread_over_cores(parcels.select("parcel_id", "block_geoid", "units", "geom_wkt", *shape))
    return with_regions(rows, layer, cell_size).withColumn(
        "region_name", F.try_element_at("hits", F.lit(-1))["region_name"]).drop("hits")


def assigned_rows(parcels: DataFrame, layer: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Every parcel row that reaches a named region: block_geoid, region_name, units, n_rows (=1)."""
    placed = parcels.where(F.col("geom_wkt").isNotNull())
    return drop_unassigned(located_rows(placed, layer, cell_size)).select(
        "block_geoid", "region_name", "units", F.lit(1).cast("bigint").alias("n_rows"))


def drop_unassigned(assigned: DataFrame) -> DataFrame:
    """Only parcels whose winning polygon has a name."""
    return assigned.where(F.col("region_name").isNotNull())


def _explode_cells(df: DataFrame, cell_size: float) -> DataFrame:
    cs = F.lit(cell_size)
    return (df.withColumn("cx", F.explode(F.sequence(F.floor(F.col("min_x") / cs), F.floor(F.col("max_x") / cs))))
            .withColumn("cy", F.explode(F.sequence(F.floor(F.col("min_y") / cs), F.floor(F.col("max_y") / cs)))))


def region_overlap_report(layer: DataFrame, cell_size: float = 0.05) -> DataFrame:
    """Pairs of polygons (ord_a < ord_b) that meet, labelled 'overlap' or 'touch'.

    Polygons are paired through the same grid equi-join as the parcel join,
    so only polygons sharing a cell are ever compared.
    """
    readable = layer.where(F.col("coords").isNotNull())
    cells = _explode_cells(readable.select("region_ord", "min_x", "min_y", "max_x", "max_y"), cell_size)
    a, b = cells.alias("a"), cells.alias("b")
    cs = F.lit(cell_size)
    cond = (
        (F.col("a.cx") == F.col("b.cx")) & (F.col("a.cy") == F.col("b.cy"))
        & (F.col("a.region_ord") < F.col("b.region_ord"))
        & (F.col("a.min_x") <= F.col("b.max_x")) & (F.col("a.max_x") >= F.col("b.min_x"))
        & (F.col("a.min_y") <= F.col("b.max_y")) & (F.col("a.max_y") >= F.col("b.min_y"))
        & (F.floor(F.greatest(F.col("a.min_x"), F.col("b.min_x")) / cs) == F.col("a.cx"))
        & (F.floor(F.greatest(F.col("a.min_y"), F.col("b.min_y")) / cs) == F.col("a.cy"))
    )
    pairs = a.join(b, cond).select(F.col("a.region_ord").alias("ord_a"), F.col("b.region_ord").alias("ord_b"))
    geo = readable.select("region_ord", "region_name", "coords_json")
    ga = geo.select(F.col("region_ord").alias("ord_a"), F.col("region_name").alias("name_a"),
                    F.col("coords_json").alias("json_a"))
    gb = geo.select(F.col("region_ord").alias("ord_b"), F.col("region_name").alias("name_b"),
                    F.col("coords_json").alias("json_b"))
    rel = (pairs.join(ga, "ord_a").join(gb, "ord_b")
           .withColumn("relation", region_pair_relation(F.col("json_a"), F.col("json_b"))))
    return rel.where(F.col("relation").isNotNull()).select("ord_a", "ord_b", "name_a", "name_b", "relation")
