"""Token ids of a corpus in compressed files.

A file is a Parquet table of blocks in ascending document order. A block holds
the ids of consecutive documents as one stream of canonical Huffman codes,
whose lengths come from the id counts of the whole corpus and are limited to
`MAX_BITS`, so that one table lookup decodes an id. Blocks decode on their own;
inside a block the bit offset of every `CHECKPOINT`th id is kept, so decoding
can start there, and all these stretches are decoded side by side.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dasymetry.session import ship_package

MAX_BITS, CHECKPOINT, BLOCK_IDS = 16, 256, 1 << 18
#: Distinct pieces whose ids a worker remembers, and distinct words.
REMEMBERED = 500_000
#: Marks that end a word and are split from it; an apostrophe can belong to a contraction.
CLOSING = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: A space inside a run of white space: cutting a text there could change its ids.
_SPACE_IN_RUN = re.compile(r"\s (?:\s|\Z)")

BLOCKS = ("part int, block int, first_id long, doc_ids array<long>, n_ids array<long>, "
          "codes binary, offsets binary")
#: Canonical codes follow from their lengths.
CODES = "id long, length long"


class _ByteMarks(dict):
    """The character that a byte-level vocabulary writes for each byte of a character, asked of the library once."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self[code] = "".join(part for part, _ in level.pre_tokenize_str(chr(code)))
        return self[code]


class Encoder:
    """Ids of texts from a byte-level BPE tokenizer file, remembering pieces between spaces.

    The tokenizer never merges across the start of ` word`, so a text's ids
    are those of its pieces, each with its leading space. New pieces that are
    one word with closing punctuation go straight to the merge model; the
    library's split pattern, its slowest part, sees only the others.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.marks = self.tokenizer.model, _ByteMarks()
        self.dtype, self.code = ("<u2", "H") if self.tokenizer.get_vocab_size() <= 1 << 16 else ("<u4", "I")
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.closing: dict[str, bytes] = {}

    def _bytes(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def _plain(self, text: str) -> bytes:
        return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _piece(self, piece: str, space: str = " ") -> bytes:
        first, line, rest = piece.partition("\n")
        if line and first and rest and not first[-1].isspace() and not rest[0].isspace():
            return self._piece(first, space) + self._closing("\n") + self._piece(rest, "")
        word = piece.rstrip(CLOSING)
        # Letters up to here are letters in every Unicode version.
        if not word.isalpha() or not (word.isascii() or max(word) < "\u0250"):
            return self._plain(space + piece)
        ids = self._word(space + word)
        return ids if word == piece else ids + self._closing(piece[len(word):])

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = self._bytes([token.id for token in self.model.tokenize(word.translate(self.marks))])
            if len(self.words) < REMEMBERED:
                self.words[word] = ids
        return ids

    def _closing(self, marks: str) -> bytes:
        found = self.closing.get(marks)
        if found is None:
            found = self._plain(marks)
            if len(marks) <= 3:
                self.closing[marks] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        if _SPACE_IN_RUN.search(text):
            return np.frombuffer(self._plain(text), self.dtype)
        first, *rest = text.split(" ")
        known = self.known
        new = {piece: self._piece(piece) for piece in set(rest).difference(known)}
        known.update(new)
        ids = b"".join([self._plain(first), *map(known.__getitem__, rest)])
        if len(known) > REMEMBERED:
            for piece in new:
                del known[piece]
        return np.frombuffer(ids, self.dtype)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this worker process; later tasks find the pieces of earlier ones."""
    return Encoder(path)


def as_ids(data: bytes, n: int) -> np.ndarray:
    """Stored ids; two or four bytes each."""
    return np.frombuffer(data, f"<u{len(data) // n}")


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal Huffman code lengths of at most `max_bits` for positive counts (package-merge)."""
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} ids do not fit codes of {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    levels, row = [], leaves
    is_leaf = np.ones(n, bool)
    for _ in range(max_bits):
        levels.append(is_leaf)
        pairs = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, pairs])
        by_weight = np.argsort(merged, kind="stable")
        row, is_leaf = merged[by_weight], by_weight < n
    lengths, take = np.zeros(n, np.int64), max(2 * n - 2, 1)
    for is_leaf in reversed(levels):
        cheapest = int(is_leaf[:take].sum())
        lengths[:cheapest] += 1
        take = 2 * (min(take, len(is_leaf)) - cheapest)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes: shorter ones first, equal lengths in order of the ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(np.uint32), lengths[order].astype(np.uint64)
        spans = np.uint64(1) << (np.uint64(MAX_BITS) - self.lengths)
        firsts = np.cumsum(spans) - spans
        codes = firsts >> (np.uint64(MAX_BITS) - self.lengths)
        top = int(self.ids.max(initial=0)) + 1
        self.code_of, self.length_of = np.zeros(top, np.uint64), np.zeros(top, np.uint64)
        self.code_of[self.ids], self.length_of[self.ids] = codes, self.lengths
        # By the next MAX_BITS bits of a stream: the id they start with and its length.
        self.next_id = np.zeros(1 << MAX_BITS, np.uint32)
        self.next_length = np.ones(1 << MAX_BITS, np.int64)
        filled = int(spans.sum())
        self.next_id[:filled] = np.repeat(self.ids, spans.astype(np.int64))
        self.next_length[:filled] = np.repeat(self.lengths, spans.astype(np.int64))

    def pack(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The ids as a bit stream, and the bit offset of every CHECKPOINTth id."""
        lengths = self.length_of[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        word = (starts >> np.uint64(5)).astype(np.int64)
        bits = self.code_of[ids] << (np.uint64(64) - lengths - (starts & np.uint64(31)))
        size = int(ends[-1] >> np.uint64(5)) + 2
        # Codes never share a bit, so sums of their 32-bit halves are exact.
        stream = np.bincount(word, (bits >> np.uint64(32)).astype(np.float64), size)
        stream += np.bincount(word + 1, (bits & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        return stream.astype(">u4").tobytes(), starts[::CHECKPOINT].astype("<u8").tobytes()

    def unpack(self, codes: bytes, offsets: bytes, n: int) -> np.ndarray:
        """The `n` ids of a bit stream, decoded from all checkpoints at once."""
        stream = np.append(np.frombuffer(codes, ">u4"), 0).astype(np.uint64)
        pairs = stream[:-1] << np.uint64(32) | stream[1:]
        at = np.frombuffer(offsets, "<u8").astype(np.int64)
        out = np.empty((len(at), CHECKPOINT), np.uint32)
        for k in range(min(n, CHECKPOINT)):
            np.minimum(at, 32 * len(pairs) - 32, out=at)  # the last stretch may end early
            bits = pairs[at >> 5] >> (48 - (at & 31)).astype(np.uint64) & np.uint64(0xFFFF)
            out[:, k] = self.next_id[bits]
            at += self.next_length[bits]
        return out.reshape(-1)[:n]


def token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, n_ids, ids) of every document; `ids` are little-endian unsigned integers of two or four bytes.

    NULL texts are empty, and every document ends with `end_id`.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        end = np.array([end_id], coder.dtype)
        for batch in batches:
            ids = [np.append(coder.encode(t.as_py() or ""), end) for t in batch["text"]]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_ids": pa.array([len(x) for x in ids], pa.int64()),
                "ids": pa.array([x.tobytes() for x in ids], pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, n_ids long, ids binary")


def codebook(tokens: DataFrame) -> Codebook:
    """Codes from the counts of all ids. The driver gets one count for each id of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids, n in zip(batch["ids"], batch["n_ids"].to_pylist(), strict=True):
                more = np.bincount(as_ids(ids.as_py(), n))
                if len(more) > len(total):
                    total, more = more, total
                total[:len(more)] += more
        seen = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})

    counts = tokens.select("n_ids", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n")).toPandas().sort_values("id")
    ids, n = counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    return Codebook(ids, code_lengths(n))


def write_blocks(tokens: DataFrame, codes: Codebook, path: str) -> None:
    """Write ids as blocks in ascending order of doc_id, and beside them the length of each id's code.

    Equal doc_ids follow in order of their ids.

    `part` numbers the written parts in that order, and `first_id` counts the
    ids before a block within its part.
    """
    book = tokens.sparkSession.sparkContext.broadcast(codes)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        ids: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            stream, offsets = book.value.pack(np.concatenate(ids))
            row = {"part": part, "block": block, "first_id": before, "doc_ids": doc_ids,
                   "n_ids": [len(x) for x in ids], "codes": stream, "offsets": offsets}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.list_(pa.int64())),
                ("codes", pa.binary()), ("offsets", pa.binary())]))

        size = 0
        for batch in batches:
            for doc_id, n, x in zip(*(batch[c].to_pylist() for c in ("doc_id", "n_ids", "ids")), strict=True):
                doc_ids.append(doc_id)
                ids.append(as_ids(x, n))
                size += len(ids[-1])
                if size >= BLOCK_IDS:
                    yield packed()
                    block, before, size, doc_ids, ids = block + 1, before + size, 0, [], []
        if ids:
            yield packed()

    order = ["doc_id", F.xxhash64("ids")]
    rows = tokens.select("doc_id", "n_ids", "ids")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, BLOCKS).write.option(
        "compression", "uncompressed").parquet(f"{path}/blocks")
    lengths = pa.table({"id": codes.ids.astype(np.int64), "length": codes.lengths.astype(np.int64)})
    tokens.sparkSession.createDataFrame(lengths, CODES).coalesce(1).write.parquet(f"{path}/codes")


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files; `start` counts the ids of all before it."""
    ship_package(spark)
    lengths = spark.read.schema(CODES).parquet(f"{path}/codes").toArrow()
    book = spark.sparkContext.broadcast(Codebook(lengths["id"].to_numpy(), lengths["length"].to_numpy()))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                x = {name: batch[name][row].as_py() for name in batch.schema.names}
                ids = book.value.unpack(x["codes"], x["offsets"], sum(x["n_ids"])).astype("<u4")
                ends = np.cumsum(x["n_ids"])
                starts = ends - x["n_ids"]
                yield pa.record_batch({
                    "part": pa.array([x["part"]] * len(ends), pa.int32()), "doc_id": pa.array(x["doc_ids"], pa.int64()),
                    "start": pa.array(starts + x["first_id"], pa.int64()), "n_tokens": pa.array(x["n_ids"], pa.int64()),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())})

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    decoded = blocks.mapInArrow(unpack, "part int, doc_id long, start long, n_tokens long, ids binary")
    return decoded.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
