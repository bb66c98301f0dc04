import random

import numpy as np
import pytest

from dasymetry.llm import substring_dedup
from dasymetry.llm.fm_index import FMIndex
from tests.llm.helpers import docs, prose, words


def brute_force(rows, size=13):
    first = {}
    for doc, text in rows:
        w = words(text)
        for k in range(len(w) - size + 1 if doc is not None else 0):
            window = tuple(w[k:k + size])
            first[window] = min(first.get(window, doc), doc)
    out = []
    for doc, text in rows:
        w = words(text)
        gone = {k + i for k in range(len(w) - size + 1 if doc is not None else 0) if first[tuple(w[k:k + size])] < doc for i in range(size)}
        out.append((doc is None, doc or 0, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_matches_brute_force(spark, monkeypatch, small):
    if small:  # many chunks and shards
        monkeypatch.setattr(substring_dedup, "CHUNK_WORDS", 300)
        monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 4000)
        monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 500)
    rng = random.Random(small)
    passages = [prose(s, n) for s, n in enumerate((12, 13, 14, 40, 60, 200))]
    texts = [" ".join(rng.choice([prose(rng.randrange(40), rng.randrange(1, 30)), *passages]) for _ in range(6)) for _ in range(60)]
    texts += [None, "", " \n\t", "one", "a " * 100, "a " * 101 + "b", "a b " * 40, passages[5], passages[5], "Ünï " * 13, "Ünï " * 13]
    rows = [*enumerate(texts), (5, texts[5]), (5, texts[6]), (None, passages[4])]
    rng.shuffle(rows)
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, `end` string, n_words int").repartition(4)
    got = substring_dedup.without_repeats(table).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_words"], r["n_removed"], r["kept_text"]) for r in got) == brute_force(rows)


def test_long_texts_are_cut_in_pieces(monkeypatch):
    texts = [(7, prose(1, 400).encode())]
    whole = [s for s, _ in substring_dedup.Cutter(0, texts).chunks()]
    pieces = substring_dedup.word_lists
    monkeypatch.setattr(substring_dedup, "word_lists", lambda text: pieces(text, 50))
    monkeypatch.setattr(substring_dedup, "CHUNK_WORDS", 100)
    cut = [s for s, _ in substring_dedup.Cutter(0, texts).chunks()]
    assert len(cut) > len(whole) == 1
    for found in cut, whole:
        windows = [p + k for s in found for p, n in zip(s.places, s.lengths) for k in range(n - 12)]
        assert sorted(windows) == list(range(388))


def test_index_finds_every_repeated_window():
    rng = np.random.default_rng(2)
    for n_words in (1, 2, 5, 300):
        lengths = rng.integers(4, 30, 50)
        text = rng.integers(0, n_words, lengths.sum())
        starts = np.cumsum(lengths) - lengths
        windows = {(k, o): tuple(text[starts[k] + o:starts[k] + o + 4]) for k in range(50) for o in range(lengths[k] - 3)}
        holders = {}
        for place, window in windows.items():
            holders.setdefault(window, []).append(place[0])
        index = FMIndex(text, starts, lengths, n_words)
        stretch, offset, low, high = index.repeated_windows(4)
        assert {(int(k), int(o)) for k, o in zip(stretch, offset)} == {p for p, w in windows.items() if len(holders[w]) > 1}
        least = index.least(np.arange(50), low, high)
        assert all(m == min(holders[windows[int(k), int(o)]]) for k, o, m in zip(stretch, offset, least))


def test_no_documents(spark):
    assert substring_dedup.without_repeats(docs(spark, [])).collect() == []
