"""Log-probability of texts under a class-based bigram model (Brown et al.).

    P(word | history) = P(class of word | class of history) * P(word | class of word)

Exchange clustering gives every word of the corpus a class: words move to the
class that raises the likelihood of the class bigrams most. The most frequent
words are exchanged one after another on their own bigram counts. From these
first classes, Spark then sums for all words how often each class stands before
and after them, and moves each word by its sums; only the class-by-class table
is needed for that. A few such rounds settle the frequent words, whose classes
every task holds. One more step places all other words, however many there are.

As a history, words beyond the frequent ones share one class. What a text needs
of them is then a join on the word alone, without its neighbours' classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dasymetry.llm.text import lower_words, stored
from dasymetry.session import ship_package

#: Words whose classes every task holds, words that make the first classes, classes, and rounds over all frequent words.
FREQUENT, FIRST, CLASSES, ROUNDS = 250_000, 800, 48, 3
#: Added to every count.
ADDED = 0.1
#: Id of the end of a text, id of all words beyond the frequent ones, and pairs of ids in one stored row.
#: Tasks take thousands of rows at once, so short rows keep their memory small.
END, OTHER, CHUNK = 0, -1, 64
#: Frequent words whose neighbours are summed together.
PART = 256


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts; words are ASCII-lower-cased UTF-8 bytes."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in lower_words(batch["text"], 1 << 23):
                found = words.flatten().value_counts()
                yield pa.record_batch({"word": found.field("values"), "n": found.field("counts")})

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def text_ids(words: pa.ListArray, frequent: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Ids of the words of all texts, an END after each text, and the words that got OTHER."""
    flat = words.flatten()
    place = pc.index_in(flat, value_set=frequent)
    ids = place.fill_null(OTHER - END - 1).to_numpy() + np.int32(END + 1)
    return np.insert(ids, words.offsets.to_numpy()[1:], END), flat.filter(place.is_null())


@dataclass
class Vocabulary:
    """Frequent words, the counts by id (the end of a text first), and totals over all words."""

    words: list[bytes]
    counts: np.ndarray
    tokens: int
    types: int


def vocabulary(counts: DataFrame, n_texts: int) -> Vocabulary:
    """Vocabulary of a table of word counts; at most FREQUENT words reach the driver."""
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("types"), F.sum("n").alias("n")).collect()
    least, held = 1 << 62, 0
    for row in sorted(levels, reverse=True):
        held += row["types"]
        if held > FREQUENT:
            break
        least = row["level"]
    frequent = sorted(((-r["n"], bytes(r["word"])) for r in counts.where(level >= least).toArrow().to_pylist()))
    return Vocabulary(
        [w for _, w in frequent], np.array([n_texts, *(-n for n, _ in frequent)], np.int64),
        sum(r["n"] for r in levels) + n_texts, sum(r["types"] for r in levels) + (n_texts > 0))


def word_ids(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """All texts as (ids, others), an END after each text.

    A row starts with the last id of the row before, so every two neighbours
    stand in exactly one row. `others` are the words of all its OTHERs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocab.words)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = pa.array(shared.value, pa.binary())
        for batch in batches:
            for words in lower_words(batch["text"]):
                ids, others = text_ids(words, frequent)
                ids = np.concatenate([np.array([END], np.int32), ids])
                again = np.arange(CHUNK, len(ids) - 1, CHUNK)
                place = np.insert(np.arange(len(ids)), again, again)
                starts = np.append(np.arange(0, len(place), CHUNK + 1), len(place))
                rare = ids[place] == OTHER
                yield pa.record_batch({
                    "ids": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids[place])),
                    "others": pa.ListArray.from_arrays(
                        pa.array(np.append(0, np.cumsum(rare))[starts], pa.int32()),
                        others.take(pa.array((np.cumsum(ids == OTHER) - 1)[place[rare]])))})

    return docs.select(F.col("text").cast("string")).mapInArrow(encode, "ids array<int>, others array<binary>")


def neighbours(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Every id but the last of its row, and the id after it."""
    ids, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy()
    inside = np.ones(max(len(ids) - 1, 0), bool)
    inside[ends[1:-1] - ends[0] - 1] = False
    return ids[:-1][inside], ids[1:][inside]


def transitions(ids: DataFrame, of: np.ndarray) -> np.ndarray:
    """How often a group of ids follows another; `of` has the group of each id, and last that of OTHER, the highest."""
    shared, n = ids.sparkSession.sparkContext.broadcast(of), int(of[OTHER]) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n * n, np.int64)
        for batch in batches:
            before, after = neighbours(batch["ids"])
            total += np.bincount(shared.value[before] * n + shared.value[after], minlength=n * n)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"pair": pa.array(seen, pa.int32()), "n": pa.array(total[seen], pa.int64())})

    table = ids.select("ids").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(n * n)
    out[table["pair"].to_numpy()] = table["n"].to_numpy()
    return out.reshape(n, n)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, rounds: int = 12) -> np.ndarray:
    """Class of each unit, by exchange clustering on the units' bigram counts."""
    units = len(bigrams)
    by_size = np.argsort(-bigrams.sum(axis=0), kind="stable")
    of = np.empty(units, np.int64)
    of[by_size] = np.arange(units) % classes
    member = np.eye(classes)[of]
    after, before = bigrams @ member, bigrams.T @ member  # by class of the next and of the previous unit
    joint = member.T @ after
    for _ in range(rounds):
        moved = 0
        for u in by_size:
            old, own = of[u], bigrams[u, u]
            right, left = after[u].copy(), before[u].copy()
            right[old] -= own
            left[old] -= own
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= own
            here = _xlogx(joint)
            row, column = _xlogx(joint + right) - here, _xlogx(joint + left[:, None]) - here
            corner = np.diag(joint)
            gain = row.sum(axis=1) - np.diag(row) + column.sum(axis=0) - np.diag(column)
            gain += _xlogx(corner + right + left + own) - np.diag(here)
            for sums, more in ((joint.sum(axis=1), right.sum() + own), (joint.sum(axis=0), left.sum() + own)):
                gain -= _xlogx(sums + more) - _xlogx(sums)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += own
            if new != old:
                moved += 1
                of[u] = new
                for table, counts in ((after, bigrams[:, u]), (before, bigrams[u])):
                    table[:, old] -= counts
                    table[:, new] += counts
        if moved <= units // 200:
            break
    return of


def _gains(joint: np.ndarray) -> np.ndarray:
    """What each class gains by a word, for each class after it (first rows) and before it, given the classes' transitions."""
    before, after = joint.sum(axis=1), joint.sum(axis=0)
    n = joint.sum() + 1
    ahead = np.log((joint + (after + ADDED) / n) / (before[:, None] + 1))
    behind = np.log((joint + (before[:, None] + ADDED) / n) / (after + 1))
    return np.concatenate([ahead[:CLASSES].T, behind[:, :CLASSES]])


def _sums_of_frequent(ids: DataFrame, of: np.ndarray, moving: np.ndarray) -> DataFrame:
    """(part, cells, n): how often each class stands after and before each of the `moving` ids.

    The ids are dealt out over the parts by turns, so that every part has its
    share of the most frequent words. Each task gives one row for each part.
    """
    side, parts = CLASSES + 1, -(-len(moving) // PART)
    order = np.arange(len(moving))
    place = np.full(len(of), -1)
    place[moving] = order % parts * PART + order // parts
    shared = ids.sparkSession.sparkContext.broadcast((of, place))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, place = shared.value
        total = np.zeros(parts * PART * 2 * side, np.int32)
        for batch in batches:
            before, after = neighbours(batch["ids"])
            for word, cell in ((place[before], classes[after]), (place[after], side + classes[before])):
                counted = word >= 0
                np.add.at(total, word[counted] * (2 * side) + cell[counted], 1)
        seen = np.flatnonzero(total)
        starts = pa.array(np.searchsorted(seen, np.arange(parts + 1) * (PART * 2 * side)), pa.int32())
        rows = pa.record_batch({
            "part": pa.array(np.arange(parts), pa.int32()),
            "cells": pa.ListArray.from_arrays(starts, pa.array(seen % (PART * 2 * side), pa.int32())),
            "n": pa.ListArray.from_arrays(starts, pa.array(total[seen]))})
        for k in range(0, parts, 64):
            yield rows.slice(k, 64)

    return ids.select("ids").mapInArrow(count, "part int, cells array<int>, n array<int>")


def _place_frequent(ids: DataFrame, of: np.ndarray, moving: np.ndarray) -> np.ndarray:
    """The class in which the neighbours of each of the `moving` ids are most likely."""
    parts = -(-len(moving) // PART)
    shared = ids.sparkSession.sparkContext.broadcast(_gains(transitions(ids, of)))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        total = np.zeros(PART * len(gains))
        for batch in batches:
            total += np.bincount(batch["cells"].flatten(), batch["n"].flatten(), len(total))
        yield pa.record_batch({"word": pa.array(batch["part"][0].as_py() + parts * np.arange(PART), pa.int32()),
                               "class": pa.array((total.reshape(PART, -1) @ gains).argmax(axis=1), pa.int32())})

    found = _sums_of_frequent(ids, of, moving).groupBy("part").applyInArrow(best, "word int, class int").where(
        F.col("word") < len(moving)).toArrow()
    out = np.zeros(len(moving), np.int64)
    out[found["word"].to_numpy()] = found["class"].to_numpy()
    return out


def _place_others(ids: DataFrame, of: np.ndarray, joint: np.ndarray) -> DataFrame:
    """(word, class, before) of all words beyond the frequent ones; `before` has the class before each occurrence."""
    shared = ids.sparkSession.sparkContext.broadcast((of, _gains(joint)))

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, starts = batch["ids"].flatten().to_numpy(), batch["ids"].offsets.to_numpy()
            classes, first, last = shared.value[0][flat], np.zeros(len(flat), bool), np.zeros(len(flat), bool)
            first[starts[:-1] - starts[0]] = last[starts[1:] - starts[0] - 1] = True
            here = flat == OTHER
            # The first id of a row has the id before it in another row, the last one the id after it.
            yield pa.record_batch({
                "word": batch["others"].flatten(),
                "before": pa.array(np.roll(classes, 1)[here], pa.int32(), mask=first[here]),
                "after": pa.array(np.roll(classes, -1)[here], pa.int32(), mask=last[here])})

    @F.arrow_udf("int")
    def best(before: pa.Array, after: pa.Array) -> pa.Array:
        gains, side = shared.value[1], CLASSES + 1
        total = np.zeros((len(before), 2 * side))
        for cells, first in ((after, 0), (before, side)):
            row = np.repeat(np.arange(len(cells)), np.diff(cells.offsets.to_numpy()))
            np.add.at(total, (row, first + cells.flatten().to_numpy()), 1)
        return pa.array((total @ gains).argmax(axis=1), pa.int32())

    # Each of these words is at most about one token in FREQUENT, so lists are short; most rows have no equal to merge with
    # before the shuffle.
    lists = ids.mapInArrow(met, "word binary, before int, after int").repartition("word").groupBy("word").agg(
        F.collect_list("before").alias("before"), F.collect_list("after").alias("after"))
    return lists.select("word", best("before", "after").alias("class"), "before")


def frequent_classes(ids: DataFrame, n_ids: int) -> np.ndarray:
    """Class of each id; the last entry, for OTHER, is CLASSES."""
    first = min(FIRST, n_ids)
    bigrams = transitions(ids, np.minimum(np.arange(n_ids + 1), first))[:first, :first]
    of = np.full(n_ids + 1, CLASSES)
    of[:first] = exchange_classes(bigrams, CLASSES)
    rest = np.arange(first, n_ids)
    for turn in range(ROUNDS if len(rest) else 0):
        # Neighbours that move at once can trade places forever, so placed words take turns.
        moving = rest[rest % 2 == turn % 2] if turn else rest
        of[moving] = _place_frequent(ids, of, moving)
    return of


@dataclass
class ClassModel:
    """Base-10 logarithms: of a class after a class, of an id in its class, and of what a class divides counts by.

    `unseen` is that of a word without a count after each class. Every class
    keeps room for one such word, so all probabilities after a class add up to 1.
    """

    vocab: Vocabulary
    of: np.ndarray
    step: np.ndarray
    word: np.ndarray
    total: np.ndarray
    unseen: np.ndarray


def train(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of all texts of `docs`, and (word, n, class) of the words beyond the frequent ones. NULL texts are empty."""
    counts = stored(word_counts(docs), "word-counts")
    vocab = vocabulary(counts, docs.count())
    ids = stored(word_ids(docs, vocab), "word-ids")
    of = frequent_classes(ids, len(vocab.counts))
    joint = transitions(ids, of)
    others = stored(_place_others(ids, of, joint), "word-classes")
    before = others.select("class", F.explode("before").alias("before")).groupBy("class", "before").agg(
        F.count("*").alias("n")).collect()
    joint = joint[:, :CLASSES]
    for r in before:
        joint[r["before"], r["class"]] += r["n"]
    types = np.bincount(of[:-1], minlength=CLASSES)
    for r in others.groupBy("class").agg(F.count("*").alias("types")).collect():
        types[r["class"]] += r["types"]
    total = joint.sum(axis=0) + ADDED * (types + 1)
    step = np.log10((joint + total / total.sum()) / (joint.sum(axis=1, keepdims=True) + 1))
    model = ClassModel(vocab, of, step, np.log10(vocab.counts + ADDED) - np.log10(total)[of[:-1]], np.log10(total),
                       np.log10((10 ** step / total).sum(axis=1) * ADDED))
    return model, others.select("word", F.size("before").cast("long").alias("n"), "class")


def _others_step(spark, model: ClassModel) -> DataFrame:
    """(before, class, step): what a class after another adds to the score of a word beyond the frequent ones."""
    after = [(k, c, float(model.step[k, c] - model.total[c])) for k in range(CLASSES + 1) for c in range(CLASSES)]
    # An unseen word has no class; its count of 0 adds log10(ADDED) later.
    unseen = [(k, -1, float(v - np.log10(ADDED))) for k, v in enumerate(model.unseen)]
    return spark.createDataFrame([*after, *unseen], "before int, class int, step double")


SCORES = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()),
                    ("others", pa.list_(pa.struct([("word", pa.binary()), ("before", pa.int32())])))])


def score(docs: DataFrame, model: ClassModel, others: DataFrame) -> DataFrame:
    """The columns of `docs` but `text`, with n_tokens, n_known, base_score and score.

    Tokens are the words and one end of text. `n_known` tokens occur in the
    training texts. `base_score` is the log10 probability under single-word
    frequencies with ADDED for every word, `score` that of the class model.
    NULL and empty texts have one token. Repeated rows stay repeated, and
    columns that have the names of results are replaced.
    """
    spark, vocab = docs.sparkSession, model.vocab
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    scale = float(np.log10(vocab.tokens + ADDED * (vocab.types + 1)))
    end_known = int(vocab.counts[END] > 0)

    @F.arrow_udf("struct<n_tokens:long,n_known:long,base_score:double,score:double,others:array<struct<word:binary,before:int>>>")
    def scores(texts: pa.Array) -> pa.Array:
        m, out = shared.value, [pa.array([], SCORES)]
        frequent = pa.array(m.vocab.words, pa.binary())
        # OTHER is the last id; what it adds to the sums comes later.
        logs, in_class = np.append(np.log10(m.vocab.counts + ADDED), 0), np.append(m.word, 0)
        step = np.pad(m.step, ((0, 0), (0, 1)))
        for words in lower_words(texts):
            ids, others = text_ids(words, frequent)
            ends = np.flatnonzero(ids == END) + 1
            starts = np.concatenate([[0], ends[:-1]])
            classes, held = m.of[ids], ids != OTHER
            before = np.concatenate([m.of[[END]], classes[:-1]])
            n_tokens = ends - starts
            rare = pa.StructArray.from_arrays([others, pa.array(before[~held], pa.int32())], ["word", "before"])
            out.append(pa.StructArray.from_arrays([
                pa.array(n_tokens), pa.array(np.add.reduceat(held, starts, dtype=np.int64) - 1 + end_known),
                pa.array(np.add.reduceat(logs[ids], starts) - scale * n_tokens),
                pa.array(np.add.reduceat(step[before, classes] + in_class[ids], starts)),
                pa.ListArray.from_arrays(pa.array([0, *np.cumsum(~held)[ends - 1]], pa.int32()), rare)], fields=list(SCORES)))
        return pa.concat_arrays(out)

    names = ("n_tokens", "n_known", "base_score", "score")
    keep = F.struct(F.lit(0).alias("_always"), *(c for c in docs.columns if c not in ("text", *names)))
    scored = stored(docs.select(F.monotonically_increasing_id().alias("row"), keep.alias("doc"),
                                scores(F.col("text").cast("string")).alias("found")).select(
        "row", "doc", "found.*"), "class-scores")
    # Words beyond the frequent ones have small counts, so no word is a hot key here.
    met = scored.select("row", F.explode("others").alias("other")).select("row", "other.*").join(others, "word", "left")
    logs = F.log10(F.coalesce("n", F.lit(0)) + ADDED)
    sums = met.withColumn("class", F.coalesce("class", F.lit(-1))).join(
        F.broadcast(_others_step(spark, model)), ["before", "class"]).groupBy("row").agg(
        F.sum(logs).alias("logs"), F.sum(logs + F.col("step")).alias("steps"), F.count("n").alias("known"))

    def more(name: str, column: str) -> Column:
        return (F.col(name) + F.coalesce(column, F.lit(0))).alias(name)

    return scored.join(sums, "row", "left").select(
        "doc.*", "n_tokens", more("n_known", "known"), more("base_score", "logs"), more("score", "steps")).drop("_always")
