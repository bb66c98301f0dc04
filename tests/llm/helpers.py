"""Small document tables, odd rows included, and a plain reading of words."""

import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def docs(spark, texts, source="s", lang="en"):
    """One document per text, with doc_ids from 0. All text is made up for the tests."""
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n):
    """`n` made-up words, different for each seed."""
    numbers = " ".join(f"w{(seed * 7919 + k * k * 31 + k) % 9973}" for k in range(n))
    return numbers.translate(str.maketrans("0123456789", "abcdefghij"))
