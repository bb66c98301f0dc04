"""Mixing sources to target numbers of words by entropy balancing.

Each document gets a rate, the number of copies it should have on average.
The rates stay as close as possible, in relative entropy, to one copy of every
document while each source's words add up to its target. Within the bounds of
0 and MAX_COPIES the solution is exponentially tilted odds:

    rate = MAX_COPIES / (1 + (MAX_COPIES - 1) * exp(-tilt * size / mean size))

with one dual variable `tilt` for each source. Newton steps find it; every step
sums over all documents on the cluster and returns one row for each source.
Rates are then rounded to whole copies so that each source stays on target.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dasymetry.llm.text import stored, word_count

MAX_COPIES = 3
#: Candidate shifts that one pass over the documents compares, and passes for one shift.
GRID, PASSES = 32, 4


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, source_size, documents, target) from a table of (source, size).

    Sources in code-point order, NULL last, take the weights in turn and share
    all words by them. A target stops at MAX_COPIES times its source's size;
    what is left over is shared again by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    # One row for each source. In order of limit by weight, the sources that reach their limit come first.
    weighed = totals.withColumn("weight", F.array(*map(F.lit, weights))[place % len(weights)]).withColumn(
        "limit", MAX_COPIES * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limits_before = F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("limit")
    weights_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shared = weighed.withColumn("per_weight", (F.sum("source_size").over(every) - limits_before) / weights_left)
    full = F.col("limit") <= F.col("weight") * F.col("per_weight")
    level = F.max(F.when(~full, F.col("per_weight"))).over(every)
    return shared.withColumn("target", F.when(full, F.col("limit")).otherwise(F.col("weight") * level).cast("double")).select(
        "source", "source_size", "documents", "target")


@dataclass
class Source:
    """What the rates of one source depend on, and the shifts that round them: (largest size, shift)."""

    source: str | None
    source_size: int
    documents: int
    target: float
    tilt: float = 0.0
    low: float = -1e4
    high: float = 1e4
    shifts: list[tuple[int, float]] = field(default_factory=list)

    @property
    def full(self) -> bool:
        return self.target >= MAX_COPIES * self.source_size


STATE = ("_source string, source_size long, mean double, target double, tilt double, full boolean, "
         "shifts array<struct<most:long,shift:double>>, low double, step double")


def _with_sources(docs: DataFrame, sources: list[Source]) -> DataFrame:
    """Each document beside the state of its source."""
    rows = [(s.source, s.source_size, max(s.source_size, 1) / max(s.documents, 1), s.target, s.tilt, s.full,
             s.shifts, s.low, (s.high - s.low) / GRID) for s in sources]
    state = docs.sparkSession.createDataFrame(rows, STATE)
    return docs.join(F.broadcast(state), docs["source"].eqNullSafe(state["_source"]))


def _rate() -> Column:
    odds = F.exp(F.greatest(F.least(-F.col("tilt") * F.col("size") / F.col("mean"), F.lit(500.0)), F.lit(-500.0)))
    return F.when(F.col("full"), F.lit(float(MAX_COPIES))).otherwise(MAX_COPIES / (1 + (MAX_COPIES - 1) * odds))


def _unrounded() -> Column:
    """The rate plus a draw from 0 to 1 that depends on the document, plus the source's shifts."""
    shift = F.aggregate(F.filter("shifts", lambda s: F.col("size") <= s["most"]), F.lit(0.0), lambda a, s: a + s["shift"])
    return _rate() + F.col("draw") + shift


def _copies(unrounded: Column) -> Column:
    return F.least(F.greatest(F.floor(unrounded), F.lit(0)), F.lit(MAX_COPIES)).cast("long")


def _tilt(sizes: DataFrame, sources: list[Source]) -> None:
    """Newton steps on the dual of all sources at once, kept inside a shrinking bracket."""
    counts = stored(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), "mix-sizes")
    for s in sources:
        share = min(max(s.target / max(MAX_COPIES * s.source_size, 1), 1e-9), 1 - 1e-9)
        s.tilt = math.log(share / (1 - share) * (MAX_COPIES - 1))
    for _ in range(60):
        words, rate = F.col("size") * F.col("n"), _rate()
        sums = _with_sources(counts, sources).groupBy("_source").agg(
            F.sum(words * rate).alias("words"),
            F.sum(words * F.col("size") / F.col("mean") * rate * (1 - rate / MAX_COPIES)).alias("slope")).collect()
        now = {r["_source"]: r for r in sums}
        off = 0.0
        for s in sources:
            if s.full or not s.source_size:
                continue
            missing = s.target - now[s.source]["words"]
            off = max(off, abs(missing) / s.target)
            s.low, s.high = (s.tilt, s.high) if missing > 0 else (s.low, s.tilt)
            step = s.tilt + missing / max(now[s.source]["slope"], 1e-300)
            s.tilt = round(step if s.low < step < s.high else (s.low + s.high) / 2, 10)
        if off < 1e-6:
            break


def _round(sizes: DataFrame, sources: list[Source]) -> None:
    """Find shifts of the draws that bring each source to its target.

    The first shift moves all documents of a source; the next two only those
    no larger than what is still missing or too much.
    """
    missing = {s.source: 1 << 62 for s in sources}
    for _ in range(3):
        for s in sources:
            s.low, s.high = -1.0, 1.0
            s.shifts.append((missing[s.source], 0.0))
        for turn in range(PASSES):
            moved = F.when(F.col("size") <= F.element_at("shifts", -1)["most"], 1.0).otherwise(0.0)
            rows = _with_sources(sizes, sources).select(
                "_source", "size", "low", "step", moved.alias("moved"), _unrounded().alias("unrounded"),
                F.explode(F.sequence(F.lit(0), F.lit(GRID))).alias("k"))
            shifted = F.col("unrounded") + F.col("moved") * (F.col("low") + F.col("k") * F.col("step"))
            taken = rows.groupBy("_source", "k").agg(F.sum(F.col("size") * _copies(shifted)).alias("words")).collect()
            by_source: dict = {s.source: [0] * (GRID + 1) for s in sources}
            for r in taken:
                by_source[r["_source"]][r["k"]] = r["words"]
            for s in sources:
                words, step, low = by_source[s.source], (s.high - s.low) / GRID, s.low
                below = max((k for k, n in enumerate(words) if n <= s.target), default=0)
                best = min(range(GRID + 1), key=lambda k: abs(words[k] - s.target))
                s.low, s.high = low + below * step, low + min(below + 1, GRID) * step
                if turn == PASSES - 1:
                    s.shifts[-1] = (s.shifts[-1][0], low + best * step)
                    missing[s.source] = int(abs(words[best] - s.target))
        if not any(missing.values()):
            break


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """`docs` with size (words), source_size, target (words of its source) and copies (0 to MAX_COPIES).

    NULL texts have no words; NULL is a source of its own. Draws depend on
    doc_id and text, so reruns agree and repeated rows get the same copies.
    Very long texts are only counted. The driver holds one row for each
    source. Columns named like the results are replaced; others keep any name.
    """
    named = [F.col(f"`{c}`") for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1 << 40)) / float(1 << 40)
    sized = docs.select(F.struct(*named).alias("doc"), F.col("source").cast("string").alias("source"),
                        word_count("text").alias("size"), draw.alias("draw"))
    sizes = stored(sized.select("source", "size", "draw"), "mix-documents")
    sources = [Source(**r.asDict()) for r in source_targets(sizes, weights).collect()]
    _tilt(sizes, sources)
    _round(sizes, sources)
    return _with_sources(sized, sources).select("doc.*", "size", "source_size", "target", _copies(_unrounded()).alias("copies"))
