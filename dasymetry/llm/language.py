"""Language of a text: known words first, character n-grams for the rest.

Each language has the log frequencies of its words. A word that the model
knows counts by them; an unseen word is scored by its character n-grams, the
longest size of which the model knows one, down to single letters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dasymetry.session import ship_package

UNDETERMINED = "und"
#: Longest character n-grams; words are marked with a space at either end.
LONGEST = 4
#: Unseen words whose scores a worker remembers.
REMEMBERED = 300_000
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Log frequencies, one column for each language; `grams` holds n-grams of all sizes."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray


def _log_frequencies(counts: DataFrame, key: str, languages: list[str], least: int) -> tuple[dict[str, int], np.ndarray]:
    """Row number of each key and its log frequency in every language, for keys counted `least` times."""
    table = counts.groupBy(key).pivot("lang", languages).agg(F.sum("n")).na.fill(0)
    total = sum((F.col(f"`{lang}`") for lang in languages), F.lit(0))
    rows = table.where(total >= least).toArrow()
    n = np.stack([rows[lang].to_numpy() for lang in languages], axis=1).astype(float)
    scores = np.log((n + 0.5) / (n.sum(axis=0) + 0.5 * (len(n) + 1)))
    return {k: i for i, k in enumerate(rows[key].to_pylist())}, scores


def train(docs: DataFrame, per_language: int = 2_000) -> LanguageModel:
    """Fit a model to labelled documents (doc_id, text, lang).

    It learns from about `per_language` documents of each language, chosen by
    a hash of their ids, which bounds the model whatever the size of the
    corpus. Rows without text or label are left out; without any labelled
    row every text is undetermined.
    """
    labelled = docs.select("doc_id", F.col("text").cast("string"), "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0)), {}, np.zeros((0, 0)))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, sizes[lang])))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("language")), share[F.col("lang")]) < per_language)
    words = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.count("*").alias("n")).persist()
    marked = F.concat(F.lit(" "), "word", F.lit(" "))

    def ngrams(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - size + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.substring(marked, at, F.lit(size)))

    pieces = F.flatten(F.array(*map(ngrams, range(1, LONGEST + 1))))
    # Each distinct word counts once: unseen words resemble the rare ones.
    grams = counts.select("lang", F.explode(pieces).alias("gram")).groupBy("lang", "gram").agg(F.count("*").alias("n"))
    model = LanguageModel(languages, *_log_frequencies(counts, "word", languages, 3),
                          *_log_frequencies(grams, "gram", languages, 5))
    counts.unpersist()
    return model


class Identifier:
    """Scores texts with a model; unseen words are looked up by n-grams once and remembered."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.row = dict(model.words)
        self.scores = np.concatenate([model.word_scores, np.zeros((REMEMBERED, len(model.languages)))])

    def _unseen(self, word: str) -> np.ndarray:
        marked = f" {word} "
        for size in range(min(LONGEST, len(marked)), 0, -1):
            known = [self.model.grams[g] for k in range(len(marked) - size + 1)
                     if (g := marked[k:k + size]) in self.model.grams]
            if known:
                return self.model.gram_scores[known].mean(axis=0)
        return np.zeros(len(self.model.languages))

    def identify(self, text: str | None) -> tuple[str, float]:
        """(language, probability); undetermined with 0 for a text without letters."""
        words = _WORD.findall((text or "").lower())
        if not self.model.languages or not any(c.isalpha() for word in words for c in word):
            return UNDETERMINED, 0.0
        for word in set(words).difference(self.row):
            if len(self.row) == len(self.scores):
                self.row = dict(self.model.words)
                return self.identify(text) if len(set(words)) < REMEMBERED else self._in_pieces(words)
            self.scores[len(self.row)] = self._unseen(word)
            self.row[word] = len(self.row)
        return self._best(self.scores[np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))].sum(axis=0))

    def _in_pieces(self, words: list[str]) -> tuple[str, float]:
        """For a text with more unseen words than are remembered."""
        known = self.model.words
        return self._best(sum(self.model.word_scores[known[w]] if w in known else self._unseen(w) for w in words))

    def _best(self, total: np.ndarray) -> tuple[str, float]:
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def identified(model: LanguageModel, text: Column, docs: DataFrame) -> Column:
    """struct<lang_pred, score> of a text column of `docs`.

    `lang_pred` is a language of the model, or `und` with score 0 for NULL
    and for texts without a letter; `score` is the model's probability.
    """
    ship_package(docs.sparkSession)
    shared, ready = docs.sparkSession.sparkContext.broadcast(model), []

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(Identifier(shared.value))
        found = [ready[0].identify(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["lang_pred", "score"])

    return identify(text.cast("string"))
