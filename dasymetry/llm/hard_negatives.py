"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

The score of two vectors is their inner product. Each vector is cut into
segments, and each segment's mean and deviation (the length of what is left
without the mean) are stored. Over a segment of `w` components,

    w * mean * mean'  -  deviation * deviation'  <=  inner product  <=  w * mean * mean'  +  deviation * deviation'

so a few numbers bound the score. A search starts with few long segments, drops
the anchors and rows that the bounds rule out, goes on with shorter segments,
and computes exact scores for the rest only.

Vectors travel in packs. Every pack of anchors meets every pack of rows in some
task; a task holds one pair of packs at a time, and only each anchor's best rows
leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dasymetry.llm.text import stored
from dasymetry.session import ship_package

#: Segments of a vector at each step of the search.
SEGMENTS = (4, 16)
#: Rows in a pack of the table, anchors in a pack of anchors, and groups of packs that are searched side by side.
PACK, ANCHORS, GROUPS = 4096, 256, 4096

PACKED = "ids binary, labels binary, vectors binary, item binary"


@dataclass
class Pack:
    """Rows in order of id, with the means and deviations of their segments."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    items: np.ndarray

    def __post_init__(self) -> None:
        self.summaries = []
        width = self.vectors.shape[1]
        for segments in SEGMENTS:
            cuts = np.unique(np.linspace(0, width, min(segments, width), endpoint=False).astype(int))
            sizes = np.diff(np.append(cuts, width))
            values = self.vectors.astype(np.float64)
            means = np.add.reduceat(values, cuts, axis=1) / sizes
            centred = values - np.repeat(means, sizes, axis=1)
            self.summaries.append((means * np.sqrt(sizes), np.sqrt(np.add.reduceat(centred * centred, cuts, axis=1))))

    def to_row(self) -> dict:
        small = self.vectors.astype(np.int16)
        vectors = small if np.array_equal(small, self.vectors) else self.vectors
        return {"ids": self.ids.tobytes(), "labels": self.labels.tobytes(), "vectors": vectors.tobytes(), "item": self.items.tobytes()}

    @classmethod
    def from_row(cls, ids: bytes, labels: bytes, vectors: bytes, item: bytes, width: int) -> Pack:
        n = len(ids) // 8
        kind = np.int16 if len(vectors) == 2 * n * width else np.int64
        return cls(np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64),
                   np.frombuffer(vectors, kind).reshape(n, width).astype(np.int64), np.frombuffer(item, np.int64))


def bounds(a: Pack, b: Pack, step: int, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of each pair, with room for rounding."""
    (means, deviations), (other_means, other_deviations) = a.summaries[step], b.summaries[step]
    middle = means[rows] @ other_means[columns].T
    spread = deviations[rows] @ other_deviations[columns].T
    spread += 1e-9 * (np.abs(middle) + spread) + 1e-6
    return middle - spread, middle + spread


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all pairs."""
    if not len(a) or not len(b):
        return np.zeros((len(a), len(b)), np.int64)
    most = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if most < 2 ** 53 else a @ b.T


def kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest of each row, or minus infinity if the row is shorter."""
    if values.shape[1] < k:
        return np.full(len(values), -np.inf)
    return np.partition(values, values.shape[1] - k, axis=1)[:, values.shape[1] - k]


def best_matches(a: Pack, b: Pack, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> Iterator[tuple[int, int, int]]:
    """(row of `a`, row of `b`, score): the first `k` of another id and a fitting label with a score from `low` to `high`.

    Higher scores come first, ties by smaller id. Rows of `a` are searches: an
    anchor with several ranges of scores has several rows.
    """
    rows, columns = np.arange(len(a.ids)), np.arange(len(b.ids))

    def fitting() -> np.ndarray:
        return ((a.labels[rows, None] == b.labels[columns]) == same_label) & (a.ids[rows, None] != b.ids[columns])

    for step in range(len(SEGMENTS)):
        least, most = bounds(a, b, step, rows, columns)
        possible = fitting() & (most >= low[rows, None]) & (least <= high[rows, None])
        # k rows that certainly fit keep out every row that cannot reach the last of them.
        certain = possible & (least >= low[rows, None]) & (most <= high[rows, None])
        possible &= most >= kth_largest(np.where(certain, least, -np.inf), k)[:, None]
        rows, columns = rows[possible.any(axis=1)], columns[possible.any(axis=0)]
        if not len(rows):
            return
    scores = exact_scores(a.vectors[rows], b.vectors[columns])
    fits = fitting() & (scores >= low[rows, None]) & (scores <= high[rows, None])
    last = kth_largest(np.where(fits, scores, np.iinfo(np.int64).min), k)
    for place, row in enumerate(rows.tolist()):
        found = np.flatnonzero(fits[place] & (scores[place] >= last[place]))
        for column in found[np.argsort(-scores[place, found], kind="stable")[:k]].tolist():
            yield row, int(columns[column]), int(scores[place, column])


def _packs(vectors: DataFrame, size: int, width: int) -> DataFrame:
    """Rows (id, label, vector, item array<long>) in packs of up to `size`; shorter vectors are filled up with zeros."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size).sort_by("id")
                table = np.zeros((part.num_rows, width), np.int64)
                lengths = part["vector"].value_lengths().to_numpy(zero_copy_only=False)
                table[np.arange(width) < lengths[:, None]] = part["vector"].flatten().to_numpy(zero_copy_only=False)
                rows = Pack(part["id"].to_numpy(), part["label"].to_numpy(), table, part["item"].flatten().to_numpy())
                yield pa.RecordBatch.from_pylist([rows.to_row()], pa.schema(
                    [(name, pa.binary()) for name in ("ids", "labels", "vectors", "item")]))

    return vectors.select("id", "label", "vector", "item").mapInArrow(pack, PACKED)


def _search(packs: DataFrame, anchors: DataFrame, width: int, same_label: bool, k: int,
            ranges: Callable[[Pack], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(anchor, item, other, score): each pack's best rows for each anchor of every anchor pack."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, b = (Pack.from_row(*(batch[f"{side}_{name}"][row].as_py() for name in ("ids", "labels", "vectors", "item")), width)
                        for side in ("a", "b"))
                found = np.array(list(best_matches(a, b, *ranges(a), same_label, k)), np.int64).reshape(-1, 3)
                yield pa.record_batch({"anchor": a.ids[found[:, 0]], "item": a.items.reshape(len(a.ids), -1)[found[:, 0], 0],
                                       "item_score": a.items.reshape(len(a.ids), -1)[found[:, 0], 1],
                                       "other": b.ids[found[:, 1]], "score": found[:, 2]})

    names = ("ids", "labels", "vectors", "item")
    groups = max(1, min(packs.count(), GROUPS))
    dealt = packs.select(F.pmod(F.row_number().over(Window.partitionBy(F.spark_partition_id()).orderBy("ids"))
                                + F.spark_partition_id(), F.lit(groups)).alias("group"), *(F.col(n).alias(f"b_{n}") for n in names))
    copies = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), *(F.col(n).alias(f"a_{n}") for n in names))
    return dealt.repartition(groups, "group").join(copies, "group").drop("group").mapInArrow(
        search, "anchor long, item long, item_score long, other long, score long")


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows (id long, label, vector array<long>).

    Rows for which `anchors` is true are anchors. An anchor's positives are its
    best `positives` other rows of the same label. For each of them, the first
    `negatives` rows of other labels are returned that score from `least` to
    `most` per cent of the positive. Higher scores come first, ties by smaller
    id. Rows with a NULL in any column take no part. Rows that share an id
    count once: the one with the smallest label and vector. Missing components
    of shorter vectors count as 0. Other columns are not read.
    """
    ship_package(vectors.sparkSession)
    known = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")).dropna().where(
        ~F.exists("vector", F.isnull))
    rows = stored(known.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "vectors")
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    nothing = F.array(F.lit(0), F.lit(0)).cast("array<long>")
    packs = stored(_packs(rows.withColumn("item", nothing), PACK, width), "vector-packs")
    asked = rows.where(anchors)

    def anywhere(a: Pack) -> tuple[np.ndarray, np.ndarray]:
        return np.full(len(a.ids), -np.inf), np.full(len(a.ids), np.inf)

    def near_positive(a: Pack) -> tuple[np.ndarray, np.ndarray]:
        # Hundreds and the rest apart, so that large scores do not overflow.
        hundreds, rest = np.divmod(a.items.reshape(-1, 2)[:, 1], 100)
        return least * hundreds - (-least * rest // 100), most * hundreds + most * rest // 100

    def first(found: DataFrame, k: int, *keys: str) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "other"))).where(
            F.col("rank") <= k)

    best = stored(first(_search(packs, _packs(asked.withColumn("item", nothing), ANCHORS, width), width, True, positives, anywhere),
                        positives, "anchor").select("anchor", F.array("other", "score").alias("item")), "positives")
    pairs = asked.join(best, asked["id"] == best["anchor"]).select("id", "label", "vector", "item")
    found = first(_search(packs, _packs(pairs, ANCHORS, width), width, False, negatives, near_positive), negatives, "anchor", "item")
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("item").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
        F.col("item_score").alias("positive_score"), F.col("score").alias("negative_score"))
