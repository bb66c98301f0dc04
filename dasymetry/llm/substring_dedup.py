"""Removal of passages that an earlier document already holds.

A word is removed if it lies in a window of WINDOW words that also stands in a
document with a smaller id.

Documents are cut into stretches of windows that share the same three words,
those with the smallest hash. Equal windows always share them, wherever they
stand, so every stretch only has to be compared with those of one shard. A
first exchange tells which of these marks occur again anywhere; stretches with
a mark of their own cannot repeat and stay where they are. Each shard builds a
compressed full-text index of the others and streams them through it: a backward
search tells how far each window's words occur elsewhere, and in which documents.

Documents are stored in compressed blocks. What the shards find is addressed to
blocks, so no single row ever has to be looked up.

Equal stretches are combined before and after they are sent to their shard, as
partial sums would be: all but the first document's are repeated as a whole. So
thousands of copies of a text, or a notice on every page, cost a shard one
stretch for each block of documents.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dasymetry.llm.fm_index import FMIndex
from dasymetry.llm.text import stored, word_lists
from dasymetry.session import ship_package

WINDOW, GRAM = 13, 3
#: Bytes of text in a block, words that are cut up at once, windows of a stretch, bytes of text for each shard, and shards of a task.
BLOCK_BYTES, CHUNK_WORDS, STRETCH_WINDOWS, SHARD_BYTES, SHARDS_PER_TASK = 4 << 20, 1 << 20, 24, 4 << 20, 4


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes of whole numbers."""
    x = (x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)


class Stretches:
    """Stretches of numbered words, and the documents they come from."""

    FIELDS = ("starts", "lengths", "docs", "blocks", "rows", "places")

    def __init__(self, words: np.ndarray, **fields: np.ndarray):
        self.words = words
        for name in self.FIELDS:
            setattr(self, name, fields[name])

    def of(self, which: np.ndarray) -> Stretches:
        return Stretches(self.words, **{name: getattr(self, name)[which] for name in self.FIELDS})

    def spread_words(self) -> np.ndarray:
        """The words of all stretches, one stretch after the other."""
        before = np.cumsum(self.lengths) - self.lengths
        return self.words[np.arange(self.lengths.sum()) + np.repeat(self.starts - before, self.lengths)]

    def repeats(self) -> np.ndarray:
        """Whether a document with a smaller id has the same stretch."""
        if not len(self.starts):
            return np.empty(0, bool)
        # The hash of a stretch: its words' hashes times rising powers of an odd number, which wrap around.
        words = self.spread_words()
        first = np.cumsum(self.lengths) - self.lengths
        powers = np.multiply.accumulate(np.full(int(self.lengths.max()), 0x2545F4914F6CDD1D, np.uint64))
        hashes = np.add.reduceat(_mixed(words) * powers[np.arange(len(words)) - np.repeat(first, self.lengths)], first)
        order = np.lexsort((self.docs, hashes))
        new = np.append(True, hashes[order][1:] != hashes[order][:-1])
        leader = np.empty(len(order), np.int64)
        leader[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        later = np.flatnonzero((self.docs > self.docs[leader]) & (self.lengths == self.lengths[leader]))
        out = np.zeros(len(order), bool)
        if len(later):
            same = self.of(later).spread_words() == Stretches(
                self.words, **{name: getattr(self, name)[leader[later]] for name in self.FIELDS}).spread_words()
            out[later] = np.logical_and.reduceat(same, np.cumsum(self.lengths[later]) - self.lengths[later])
        return out


def joined_spans(found: Stretches) -> list[np.ndarray]:
    """(blocks, rows, starts, ends) of stretches, joined where those of one row touch or overlap."""
    order = np.lexsort((found.places, found.rows, found.blocks))
    blocks, rows, starts = found.blocks[order], found.rows[order], found.places[order]
    ends = starts + found.lengths[order]  # these rise with the starts
    apart = (blocks[1:] != blocks[:-1]) | (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1])
    first, last = np.append(True, apart)[:len(rows)], np.append(apart, True)[:len(rows)]
    return [blocks[first], rows[first], starts[first], ends[last]]


class Cutter:
    """Cuts the documents of a block into stretches, a bounded number of words at a time."""

    def __init__(self, block: int, texts: list[tuple[int | None, bytes | None]]):
        self.block, self.texts = block, texts
        self.clear()

    def clear(self) -> None:
        self.number: dict[bytes, int] = {}
        self.parts: list[np.ndarray] = []
        self.owners: list[tuple[int, int, int]] = []
        self.size = 0

    def add(self, doc: int, row: int, place: int, words: list[bytes]) -> None:
        """Words of a document from `place` on."""
        number = self.number
        self.parts.append(np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words)))
        self.owners.append((doc, row, place))
        self.size += len(words)

    def chunks(self) -> Iterator[tuple[Stretches, np.ndarray]]:
        """All stretches and their marks. Long texts are cut with an overlap, so that no window is lost."""
        for row, (first, (doc, text)) in enumerate(zip(first_rows(self.texts), self.texts, strict=True)):
            if doc is None or first != row:
                continue
            before: list[bytes] = []
            place = 0
            for words in word_lists(text or b""):
                self.add(doc, row, place - len(before), before + words)
                place += len(words)
                before = (before + words)[1 - WINDOW:]
                if self.size >= CHUNK_WORDS:
                    yield self.stretches()
                    self.clear()
        if self.size:
            yield self.stretches()

    def stretches(self) -> tuple[Stretches, np.ndarray]:
        words = np.concatenate([*self.parts, np.zeros(WINDOW, np.int64)])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.number), np.uint64, len(self.number))[words]
        least = _mixed(hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[2:] * np.uint64(7))
        width = 1
        while width < WINDOW - GRAM + 1:
            step = min(width, WINDOW - GRAM + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        sizes = np.array([len(p) for p in self.parts])
        part = np.repeat(np.arange(len(sizes)), sizes)
        first = np.cumsum(sizes) - sizes
        windows = np.flatnonzero(np.arange(len(part)) + WINDOW <= (first + sizes)[part])
        least = least[windows]
        new = np.append(True, (np.diff(windows) != 1) | (least[1:] != least[:-1]))[:len(windows)]
        run = np.maximum.accumulate(np.where(new, np.arange(len(windows)), 0))
        new |= (np.arange(len(windows)) - run) % STRETCH_WINDOWS == 0
        begins = np.flatnonzero(new)
        starts = windows[begins]
        owner = np.array(self.owners, np.int64).reshape(-1, 3)[part[starts]]
        return Stretches(
            words, starts=starts, lengths=np.diff(np.append(begins, len(windows))) + WINDOW - 1, docs=owner[:, 0],
            blocks=np.full(len(starts), self.block), rows=owner[:, 1], places=owner[:, 2] + starts - first[part[starts]]), least[begins]

    def packs(self, repeated: np.ndarray, shards: int) -> Iterator[tuple[int, bytes]]:
        """(shard, pack): stretches whose marks occur again, and spans already known to repeat."""
        for every, marks in self.chunks():
            known = every.repeats()
            if known.any():
                yield int(marks[known][0] % np.uint64(shards)), _pack(joined_spans(every.of(known)))
            rest = np.flatnonzero(~known & (np.isin(marks, repeated) | shared_marks(marks, every.docs)))
            shard = (marks[rest] % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            vocabulary = np.array(list(self.number), object)
            for which in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else ():
                part = every.of(rest[which])
                used, words = np.unique(part.spread_words(), return_inverse=True)
                small = np.uint16 if len(used) <= 1 << 16 else np.uint32
                yield int(shard[which[0]]), _pack([
                    b" ".join(vocabulary[used]), words.astype(small), part.lengths.astype(np.uint8), part.docs, self.block,
                    part.rows.astype(np.uint32), part.places])


def first_rows(texts: list[tuple[int | None, bytes | None]]) -> list[int]:
    """For each row of a block, the first one with the same id and text."""
    first: dict = {}
    return [first.setdefault(text, row) for row, text in enumerate(texts)]


def shared_marks(marks: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether several documents have the mark."""
    order = np.lexsort((docs, marks))
    new = np.append(True, marks[order][1:] != marks[order][:-1])[:len(order)]
    group = np.cumsum(new) - 1
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(order))[:new.sum()] - 1
    out = np.empty(len(order), bool)
    out[order] = (docs[order][first] != docs[order][last])[group]
    return out


def _pack(parts: list) -> bytes:
    return zstandard.compress(pickle.dumps(parts, 5), 3)


def _unpack(pack: bytes) -> list:
    return pickle.loads(zstandard.decompress(pack))


def repeated_marks(asked: list[tuple[int, np.ndarray]]) -> Iterator[tuple[int, bytes]]:
    """For each block, those of its marks that another chunk of documents has too."""
    marks = np.concatenate([m for _, m in asked])
    seen, times = np.unique(marks, return_counts=True)
    again = seen[times > 1]
    for block, own in asked:
        found = own[np.isin(own, again)]
        if len(found):
            yield block, _pack([found])


def search_shard(packs: Iterator[bytes]) -> Iterator[list[np.ndarray]]:
    """Spans (blocks, rows, starts, ends) of one shard's stretches that also stand in a document with a smaller id."""
    number: dict[bytes, int] = {}
    columns: list[list[np.ndarray]] = []
    for pack in packs:
        parts = _unpack(pack)
        if len(parts) == 4:
            yield parts
            continue
        text, words, lengths, docs, block, rows, places = parts
        names = text.split(b" ")
        numbers = np.fromiter((number.setdefault(w, len(number)) for w in names), np.int64, len(names))
        columns.append([numbers[words], lengths.astype(np.int64), docs, np.full(len(docs), block), rows.astype(np.int64), places])
    if not columns:
        return
    words, lengths, docs, blocks, rows, places = map(np.concatenate, zip(*columns, strict=True))
    every = Stretches(words, starts=np.cumsum(lengths) - lengths, lengths=lengths, docs=docs, blocks=blocks, rows=rows, places=places)
    known = every.repeats()
    rest = every.of(~known)
    yield joined_spans(every.of(known))
    index = FMIndex(words, rest.starts, rest.lengths, len(number))
    stretch, offset, low, high = index.repeated_windows(WINDOW)
    earlier = index.least(rest.docs, low, high) < rest.docs[stretch]
    found = rest.of(stretch[earlier])
    found.places, found.lengths = found.places + offset[earlier], np.full(len(found.places), WINDOW)
    yield joined_spans(found)


def _rows(pairs: list[tuple[int, bytes]], name: str) -> pa.RecordBatch:
    return pa.record_batch({name: pa.array([n for n, _ in pairs], pa.int64()), "pack": pa.array([p for _, p in pairs], pa.binary())})


def _by_shard(packs: DataFrame, shards: int) -> DataFrame:
    return packs.repartition(shards // SHARDS_PER_TASK + 1, "shard").sortWithinPartitions("shard")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    rows = (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows))
    return groupby(rows, key=lambda row: row["shard"][0].as_py())


def _with_packs(blocks: DataFrame, packs: DataFrame) -> DataFrame:
    """Blocks with all packs addressed to them. Both sides are in proportion to the text, so neither is sent to all tasks."""
    addressed = packs.groupBy("block").agg(F.collect_list("pack").alias("packs"))
    return blocks.join(addressed.hint("merge"), "block", "left")


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every document; kept_text has the words left, joined by single spaces.

    Ids are whole numbers. Documents without an id keep all their words and
    take none from others. Of rows that share an id, none counts as earlier,
    so repeated rows stay repeated. NULL and empty texts have no words. Texts
    of any length are read whole. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))

    def block_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                block.append((doc.as_py(), text.as_py()))
                size += len(block[-1][1] or b"")
                if size >= BLOCK_BYTES:
                    yield _rows([(size, _pack(block))], "size")
                    block, size = [], 0
        yield _rows([(size, _pack(block))] if block else [], "size")

    blocks = stored(texts.mapInArrow(block_up, "size long, pack binary").select(
        F.monotonically_increasing_id().alias("block"), "size", F.col("pack").alias("texts")), "document-blocks")
    shards = (blocks.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pack in zip(batch["block"].to_pylist(), batch["texts"], strict=True):
                for _, marks in Cutter(block, _unpack(pack.as_py())).chunks():
                    marks = np.unique(marks)
                    shard = marks % np.uint64(shards)
                    order = np.argsort(shard, kind="stable")
                    parts = np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []
                    yield pa.record_batch({"shard": pa.array([int(shard[p[0]]) for p in parts], pa.int64()),
                                           "block": pa.array([block] * len(parts), pa.int64()),
                                           "marks": pa.array([marks[p].tobytes() for p in parts], pa.binary())})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _shards(batches):
            asked = [(row["block"][0].as_py(), np.frombuffer(row["marks"][0].as_py(), np.uint64)) for row in rows]
            yield _rows(list(repeated_marks(asked)), "block")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pack, answers in zip(batch["block"].to_pylist(), batch["texts"], batch["packs"], strict=True):
                repeated = np.concatenate([np.empty(0, np.uint64), *(_unpack(a)[0] for a in answers.as_py() or ())])
                yield _rows(list(Cutter(block, _unpack(pack.as_py())).packs(repeated, shards)), "shard")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _shards(batches):
            for blocks, *spans in search_shard(row["pack"][0].as_py() for row in rows):
                cuts = np.flatnonzero(np.diff(blocks)) + 1  # spans are in order of blocks
                yield _rows([(int(blocks[part[0]]), _pack([s[part] for s in spans]))
                             for part in np.split(np.arange(len(blocks)), cuts) if len(part)], "block")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, found in zip(batch["texts"], batch["packs"], strict=True):
                texts = _unpack(pack.as_py())
                spans: dict[int, list] = {}
                for rows, starts, ends in map(_unpack, found.as_py() or ()):
                    for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True):
                        spans.setdefault(row, []).append((start, end))
                kept = [kept_words(text, spans.get(row, [])) for (_, text), row in zip(texts, first_rows(texts), strict=True)]
                yield pa.record_batch({
                    "doc_id": pa.array([doc for doc, _ in texts], pa.int64()), "n_words": pa.array([n for n, _, _ in kept], pa.int64()),
                    "n_removed": pa.array([n for _, n, _ in kept], pa.int64()), "kept_text": pa.array([t for _, _, t in kept], pa.string())})

    asked = blocks.select("block", "texts").mapInArrow(ask, "shard long, block long, marks binary")
    repeated = _by_shard(asked, shards).mapInArrow(answer, "block long, pack binary")
    cuts = _with_packs(blocks, repeated).select("block", "texts", "packs").mapInArrow(cut, "shard long, pack binary")
    spans = _by_shard(cuts, shards).mapInArrow(search, "block long, pack binary")
    return _with_packs(blocks, spans).select("texts", "packs").mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept_text string")


def kept_words(text: bytes | None, spans: list[tuple[int, int]]) -> tuple[int, int, str]:
    """Number of words, number of words inside the spans, and the others joined."""
    words = [w for part in word_lists(text or b"") for w in part]
    left, end = [], 0
    for start, stop in sorted(spans):
        left += words[end:start]
        end = max(end, stop)
    left += words[end:]
    return len(words), len(words) - len(left), b" ".join(left).decode()
