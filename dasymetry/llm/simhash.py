"""Near-duplicate documents by SimHash and an inverted index of byte positions.

A fingerprint has eight bytes. Two fingerprints that differ in at most `d`
bits differ in at most `d` bytes, so they share at least `8 - d` positional
bytes: the count that a pair must reach. The index has one posting list for
every choice of `8 - d` byte positions and their values, so two fingerprints
meet in a list exactly when they reach that count, and no list of a single
common byte is ever paired up. Each pair that meets is then verified bit by bit.

Equal fingerprints are one entry of the index, and members of a list differ
only in the `d` bytes left out. That bounds a list (65,536 entries for two
bits), whatever the size of a group of copies.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dasymetry.llm.components import connected_components
from dasymetry.llm.text import stored, word_lists
from dasymetry.session import ship_package

COMMON = 10_000
_LOW_BITS = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, lowest bit first."""
    # Each byte of a lane counts one bit; 255 hashes cannot overflow it.
    lanes = (hashes[None, :] >> _SHIFTS) & _LOW_BITS
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=1)
    by_byte = sums.astype("<u8").view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    return by_byte.T.reshape(64)


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text, as a signed integer.

    ASCII letters are lower-cased, every `shingle` consecutive words are one
    feature, repeats included; fewer words are one feature, none give 0. A
    bit is set if it is set in more than half the features' hashes.
    """
    counts, total, words = np.zeros(64, np.int64), 0, []
    for more in word_lists((text or b"").lower()):
        words += more
        n = len(words) - shingle + 1
        if n > 0:
            features = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, features, repeat(42)), np.uint64, n)
            counts += bit_counts(hashes)
            total += n
            words = words[n:]
    if not total and words:
        counts, total = bit_counts(np.array([xxhash.xxh64_intdigest(b" ".join(words), 42)], np.uint64)), 1
    bits = np.packbits(counts * 2 > total, bitorder="little")
    return int(bits.view("<i8")[0])


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def spanning_links(fingerprints: list[int], free: list[int], max_bits: int) -> list[dict]:
    """Verified links within one posting list, enough to connect all that are within `max_bits` of each other.

    `free` are the bytes in which members may differ. A short list compares
    its members with each other; a long one looks up every way to flip up to
    `max_bits` free bits, so the work stays in proportion to its length.
    """
    bits = [8 * byte + k for byte in free for k in range(8)]
    flips = {_signed(sum(1 << b for b in some)) for n in range(1, max_bits + 1) for some in combinations(bits, n)}
    root: dict[int, int] = {}

    def find(f: int) -> int:
        while root[f] != f:
            root[f] = f = root[root[f]]
        return f

    links = []
    for f in fingerprints:
        near = [g for g in root if f ^ g in flips] if len(root) < len(flips) else \
            [f ^ flip for flip in flips if f ^ flip in root]
        root[f] = f
        for g in near:
            if find(f) != find(g):
                root[find(f)] = find(g)
                links.append({"a": f, "b": g})
    return links


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    `component_id` is the smallest `doc_id` reachable over links of at most
    `max_bits` (0 to 3) differing bits, the document itself included. Ids can be of any type that has an order.
    NULL and empty texts have fingerprint 0 and link like any other. Repeated
    rows stay repeated; an empty table gives an empty result. Other columns
    are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts.cast(pa.binary())], pa.int64())

    marks = stored(docs.select("doc_id", fingerprints(F.col("text").cast("string")).alias("fingerprint")), "simhash")
    distinct = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))

    free = list(combinations(range(8), max_bits))
    kept = [_signed((1 << 64) - 1 - sum(255 << 8 * byte for byte in some)) for some in free]

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def verified(lists: pa.Array, which: pa.Array) -> pa.Array:
        links = [spanning_links(f, list(free[k]), max_bits)
                 for f, k in zip(lists.to_pylist(), which.to_pylist(), strict=True)]
        return pa.array(links, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    # Few bytes become many postings, so they are spread out first.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    postings = distinct.repartition(tasks).select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in kept))).alias("which", "shared_bytes"))
    lists = postings.groupBy("which", "shared_bytes").agg(
        F.collect_list("fingerprint").alias("list")).where(F.size("list") > 1)
    links = lists.select(F.explode(verified("list", "which")).alias("link")).select("link.*")
    roots = connected_components(links)

    # A component's id is the smallest document of all its fingerprints, which need not be at its root.
    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = grouped.join(smallest, "root").select("fingerprint", "component_id")
    named = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", "n", F.coalesce("component_id", "first_id").alias("component_id"))

    # Fewer than COMMON fingerprints can each have more than 1/COMMON of the documents. They are broadcast, so
    # that a large group of copies stays spread out; the others meet their documents by fingerprint.
    common = named.where(F.col("n") > marks.count() // COMMON)
    rest = marks.join(F.broadcast(common), "fingerprint", "left_anti").join(named, "fingerprint")
    return marks.join(F.broadcast(common), "fingerprint").unionByName(rest).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
