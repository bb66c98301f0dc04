"""Text quality: repetition within a document, and lines that a host repeats on its pages.

Menus, footers and notices recur on many pages of one host. A line that
stands in more than a few of a host's documents is removed, however many
documents the host has, and a document that is little else is rejected. Exact
copies of a document count once, so a text that was merely copied does not
turn into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dasymetry.llm.text import let, stored, text_words, window_hashes

#: Distinct texts of a host that may share a line; in more of them the line is common.
MOST = 6
#: A document must keep so many words and this share of them.
KEPT_WORDS, KEPT_SHARE = 10, 0.5
#: Lines with more than this fraction of all lines are sent to every task; there are fewer than so many.
FREQUENT = 10_000


def line_hash(line: Column, host: str) -> Column:
    """Equal for lines of one host that differ only in case, digits and white space."""
    return F.xxhash64(F.col(host), F.regexp_replace(F.regexp_replace(F.lower(line), r"\d+", "0"), r"\s+", ""))


def common_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """(page, common): hashes of a text's lines that stand in more than MOST distinct texts of its host.

    `page` is the hash of host and text; pages without common lines are left
    out. NULL is a host of its own. Lines without a letter or digit are never
    common.
    """
    lines = F.array_distinct(F.transform(F.filter(
        F.split("text", "\n"), lambda line: line.rlike(r"[\p{L}\p{N}]")), lambda line: line_hash(line, host)))
    pages = stored(docs.where("text is not null").select(F.xxhash64(host, "text").alias("page"), lines.alias("lines")), "page-lines")
    each = pages.select("page", F.explode("lines").alias("line"))
    return _common(each).groupBy("page").agg(F.collect_set("line").alias("common"))


def _common(each: DataFrame) -> DataFrame:
    """The rows of a table of lines (page, line, ...) whose line stands on more than MOST distinct pages.

    The most frequent lines are sent to every task, so that their rows stay
    where they are; all others meet by their hash.
    """
    common = stored(each.groupBy("line").agg(F.countDistinct("page").alias("pages"), F.count("*").alias("n")).where(
        F.col("pages") > MOST), "common-lines")
    frequent = F.broadcast(common.where(F.col("n") > each.count() // FREQUENT).select("line"))
    return each.join(frequent, "line", "left_semi").unionByName(
        each.join(frequent, "line", "left_anti").join(common.select("line"), "line", "left_semi"))


def without_common_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """`docs` with `clean_text`, the text without its host's common lines. NULL texts stay NULL."""
    # Stored, its size is known: Spark sends a small table to all tasks and leaves the texts where they are.
    common = stored(common_lines(docs, host), "common-lines-of-pages").select(
        F.col("page").alias("_page"), F.col("common").alias("_common"))
    rest = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_common", line_hash(line, host)))
    clean = F.when(F.col("_common").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    return docs.join(common, F.xxhash64(docs[host], docs["text"]) == F.col("_page"), "left").withColumn(
        "clean_text", clean).drop("_page", "_common")


def repeated_words(windows: Column, size: int) -> Column:
    """Words inside windows of `size` words that occur twice or more, from the hashes of all windows in order."""
    def repeats(pairs: Column) -> Column:
        last = F.size(pairs) - 1
        return F.array_sort(F.array_compact(F.transform(pairs, lambda p, k: F.when(
            ((k > 0) & (pairs[F.greatest(k - 1, F.lit(0))]["hash"] == p["hash"]))
            | ((k < last) & (pairs[F.least(k + 1, last)]["hash"] == p["hash"])), p["at"]))))

    pairs = F.array_sort(F.transform(windows, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        F.aggregate(let(pairs, repeats), start, lambda seen, at: F.struct(
            (at + size).alias("end"), (seen["n"] + at + size - F.greatest(seen["end"], at)).alias("n")), lambda s: s["n"]))


def with_quality(docs: DataFrame, host: str = "source") -> DataFrame:
    """The columns of `docs` but `text`, with measures of every text and the verdict `kept`.

    Measures: n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in 5-word windows that occur twice or more) and
    base_failed (under 10 words, or over 20 % of them repeated). `kept` is
    false if base_failed, or if the text without the common lines of its host
    (see `without_common_lines`) is too short. NULL and empty texts have no
    words and fail. Columns named like the results are replaced.

    Each text is read once, by the task that holds it; only the hashes of its
    lines leave the task. All words of a text are in memory together.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    split = F.split(F.coalesce("text", F.lit("")), "\n")
    lines = F.filter(split, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    marks = F.transform(F.filter("lines", lambda line: line.rlike(r"[\p{L}\p{N}]")), lambda line: F.struct(
        line_hash(line, "host").alias("line"), F.size(text_words(line)).alias("size")))
    measured = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*(c for c in docs.columns if c != "text" and c not in names)).alias("doc"),
        F.col(host).alias("host"), F.col("text").cast("string").alias("text"), text_words(F.col("text")).alias("words"),
        lines.alias("lines")).select(
        "row", "doc", F.xxhash64("host", "text").alias("page"), marks.alias("marks"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        let(window_hashes(hashes, 5), lambda w: repeated_words(w, 5)).cast("long").alias("n_repeat_words")), "text-quality")
    each = measured.select("row", "page", F.explode("marks").alias("mark")).select("row", "page", "mark.*")
    removed = _common(each).groupBy("row").agg(F.sum("size").alias("removed"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.join(removed, "row", "left").select("doc.*", *names[:5], failed.alias("base_failed"), (
        ~failed & (left >= KEPT_WORDS) & (left >= KEPT_SHARE * F.col("n_words"))).alias("kept"))
