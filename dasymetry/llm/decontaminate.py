"""Benchmark passages in training documents, found with suffix arrays.

Training documents are cut into shards, one suffix array each, built where the
documents are read. Every suffix of every test item is looked up in every
shard by binary search; a suffix that occurs for at least `window` words is a
verbatim match, and matches of neighbouring suffixes join into the longest one.
Only positions followed by enough words that occur in some test item enter a
suffix array, since no other position can match.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dasymetry.llm.text import word_lists
from dasymetry.session import ship_package

#: Lower-cases ASCII letters and turns all other ASCII characters but digits into spaces.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Words of one shard, and of the test items that a worker holds as one block.
SHARD_WORDS, BLOCK_WORDS = 1 << 21, 1 << 20

MATCHES = "struct<n_words:long,matches:array<struct<start:long,end:long,item_id:string,item_start:long>>>"


def words(text: bytes | None) -> list[list[bytes]]:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters, in pieces of bounded size."""
    return word_lists((text or b"").translate(_WORD_BYTES))


class TestItems:
    """Test items as numbered words, and what each suffix must match."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.number: dict[bytes, int] = {}
        self.items = []
        for item_id, text in items:
            ids = [self.number.setdefault(w, len(self.number) + 1) for part in words(text) for w in part]
            if ids:
                self.items.append((item_id, np.array(ids, ">u4").tobytes(), min(window, len(ids))))
        self.shortest = min((length for _, _, length in self.items), default=0)
        self.longest = max((length for _, _, length in self.items), default=0)

    def numbered(self, text: bytes | None) -> np.ndarray:
        """The words of a text by number; 0 for words of no item."""
        parts = [np.fromiter(map(self.number.get, part, repeat(0)), np.uint32, len(part)) for part in words(text)]
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)

    def matches(self, shard: np.ndarray) -> list[tuple[int, int, str, int]]:
        """(start, end, item, start in the item) of the maximal matches in numbered words."""
        if not self.items:
            return []
        stops = np.flatnonzero(np.append(shard, 0) == 0)
        at = np.arange(len(shard))
        starts = np.flatnonzero(stops[np.searchsorted(stops, at)] - at >= self.shortest)
        data = shard.astype(">u4").tobytes()
        suffixes = sorted((data[4 * p:4 * (p + self.longest)], p) for p in starts.tolist())
        keys = [key for key, _ in suffixes]
        found = []
        for item_id, item, length in self.items if keys else []:
            open_matches: dict[int, int] = {}  # start of the match by its latest position
            for offset in range(len(item) // 4 - length + 2):
                suffix = item[4 * offset:4 * (offset + length)]
                low = bisect_left(keys, suffix)
                high = bisect_left(keys, suffix + b"\xff" * 4, low) if len(suffix) == 4 * length else low
                here = {p: open_matches.pop(p - 1, p) for _, p in suffixes[low:high]}
                found += [(start, p + length, item_id, offset - 1 - p + start) for p, start in open_matches.items()]
                open_matches = here
        return found


def find_matches(texts: pa.Array, items: TestItems) -> pa.Array:
    """Word count and maximal matches of each text; texts are searched a shard at a time."""
    out: list[dict] = []
    shard: list[np.ndarray] = []

    def search() -> None:
        ends = np.cumsum([len(ids) for ids in shard])
        docs = [{"n_words": len(ids) - 1, "matches": []} for ids in shard]
        for start, end, item_id, item_start in items.matches(np.concatenate(shard)):
            doc = int(np.searchsorted(ends, start, "right"))
            first = int(ends[doc]) - len(shard[doc])
            docs[doc]["matches"].append(
                {"start": start - first, "end": end - first, "item_id": item_id, "item_start": item_start})
        out.extend(docs)
        shard.clear()

    size = 0
    for text in texts.cast(pa.binary()):
        shard.append(np.append(items.numbered(text.as_py()), np.uint32(0)))  # no match crosses the 0 between texts
        size += len(shard[-1])
        if size >= SHARD_WORDS:
            search()
            size = 0
    if shard:
        search()
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct([
        ("start", pa.int64()), ("end", pa.int64()), ("item_id", pa.string()), ("item_start", pa.int64())])))]))


def _blocks(items: DataFrame):
    """Test items in blocks of bounded size, so a large benchmark never has to fit one Python object."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        block.append((row[0], bytes(row[1] or b"")))
        size += len(block[-1][1]) // 4 + 1
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def benchmark_matches(items: DataFrame, text: str | Column, window: int = 10) -> tuple[Column, Column]:
    """Columns for a table of documents: the text's word count and its matches with `items` (item_id, text).

    A match is a maximal run of at least `window` consecutive words of an
    item (of the whole item, if it is shorter) with start and end in the
    document and start in the item, in words. NULL and empty texts have no
    words and no matches; items without words match nothing; repeated items
    each match. Without items no document has matches.
    """
    spark = items.sparkSession
    ship_package(spark)

    def column(block: list) -> Column:
        shared, ready = spark.sparkContext.broadcast(block), []

        @F.arrow_udf(MATCHES)
        def matches(texts: pa.Array) -> pa.Array:
            if not ready:
                ready.append(TestItems(shared.value, window))
            return find_matches(texts, ready[0])

        return matches(F.col(text).cast("string") if isinstance(text, str) else text)

    found = [column(block) for block in _blocks(items)]
    return found[0]["n_words"], F.concat(*(f["matches"] for f in found)) if len(found) > 1 else found[0]["matches"]


def words_covered(matches: str | Column) -> Column:
    """Number of words inside any of the matches."""
    nothing = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(matches), nothing,
        lambda seen, m: F.struct(
            F.greatest(seen["end"], m["end"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(seen["end"], m["start"]))).alias("n")),
        lambda seen: seen["n"])


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no passage of `items`; columns and repeated rows stay as they are."""
    _, matches = benchmark_matches(items, docs["text"].cast("string"), window)
    return docs.where(F.size(matches) == 0)
