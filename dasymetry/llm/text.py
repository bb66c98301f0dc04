"""Words, table reads and materialised steps shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dasymetry.session import job_dir, shared_dir
from dasymetry.sources.tables import table_path

#: A word is a run of characters other than ASCII white space; `bytes.split` cuts the same runs.
WORD = r"[^\x20\x09-\x0D]+"
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def documents(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "documents")).select(*columns or "*")


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_lists(text: bytes, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text in order, as one list for each piece of about `size` bytes.

    Pieces end at white space, so a very long text never has all its words in
    memory at once.
    """
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + size)
        end = space.start() if space else len(text)
        yield text[start:end].split()
        start = end


def lower_words(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.ListArray]:
    """The ASCII-lower-cased words of each text as binary values; NULL has none.

    Each array covers as many texts as have about `size` bytes together, so
    that a batch of long texts never has all its words in memory at once.
    """
    part = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in pairwise([*starts, len(texts)]):
        found = pc.ascii_split_whitespace(pc.ascii_lower(texts[start:end].fill_null("")))
        flat = found.flatten().cast(pa.binary())
        # White space at either end of a text leaves an empty word there.
        real = pc.binary_length(flat).to_numpy() > 0
        ends = np.concatenate([[0], np.cumsum(real)])[found.offsets.to_numpy() - found.offsets[0].as_py()]
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat.filter(pa.array(real)))


def checkpoint(df: DataFrame) -> DataFrame:
    """Store a small intermediate result in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Store a larger intermediate result as a Parquet table in the shared folder and read it back."""
    path = job_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_words(text: Column) -> Column:
    """The words of a text as an array; empty for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often `body` uses it, even inside lambdas."""
    return F.transform(F.array(value), body)[0]


def window_hashes(hashes: Column, size: int) -> Column:
    """64-bit hash of every `size` consecutive entries of an array of hashes; empty if there are fewer."""
    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - size, F.lit(0)))
        return F.when(F.size(h) >= size, F.transform(starts, lambda k: F.xxhash64(*(h[k + i] for i in range(size))))).otherwise(
            F.array().cast("array<bigint>"))

    return let(hashes, windows)
