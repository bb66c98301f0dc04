import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dasymetry.llm import class_lm
from dasymetry.llm.queries import class_model_scores
from dasymetry.llm.text import lower_words
from tests.llm.helpers import docs, prose, words


@pytest.mark.parametrize("frequent", [250_000, 20])
def test_counts_and_base_scores_match_brute_force(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(class_lm, "FREQUENT", frequent)  # 20 sends most words through the join
    texts = [None, "", "The the THE end", "unseen", *(prose(k % 7, 30 + k) for k in range(60)), "Été été " * 40]
    docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    lower = ["".join(c.lower() if c.isascii() else c for c in t or "") for t in texts]
    trained = [t for i, t in enumerate(lower) if zlib.crc32(str(i).encode()) % 10]
    counts = Counter(w for t in trained for w in [*words(t), None])
    n, v = sum(counts.values()), len(counts)
    for r in class_model_scores(spark, str(tmp_path)).collect():
        tokens = [*words(lower[r["doc_id"]]), None]
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert r["base_score"] == pytest.approx(base) and math.isfinite(r["score"]) and r["score"] < 0


def test_exchange_separates_words_that_alternate():
    bigrams = np.zeros((12, 12))
    counts = np.arange(36).reshape(6, 6) + 5
    bigrams[:6, 6:], bigrams[6:, :6] = counts, counts[::-1]  # the first six are always followed by the last six
    of = class_lm.exchange_classes(bigrams, classes=2)
    assert len(set(of[:6])) == len(set(of[6:])) == 1 and of[0] != of[6]


def test_class_model_beats_single_words_on_held_out_text(spark):
    # Made-up sentences with a fixed order of word kinds.
    texts = [" ".join(f"det{k * i % 5} noun{k * i % 11} verb{(k + i) % 13}" for k in range(1, 30)) for i in range(1, 60)]
    model, counts = class_lm.train(docs(spark, texts[:50]))
    got = class_lm.score(docs(spark, texts[50:]), model, counts).collect()
    assert sum(r["score"] for r in got) > 0.8 * sum(r["base_score"] for r in got)


def test_no_training_texts(spark):
    model, counts = class_lm.train(docs(spark, []))
    r = class_lm.score(docs(spark, ["a b"]), model, counts).first()
    assert (r["n_tokens"], r["n_known"]) == (3, 0) and r["base_score"] == 0 and math.isfinite(r["score"])


@pytest.mark.parametrize("frequent", [250_000, 12])
def test_scores_match_a_plain_class_model(spark, monkeypatch, frequent):
    monkeypatch.setattr(class_lm, "FREQUENT", frequent)
    monkeypatch.setattr(class_lm, "CHUNK", 7)  # rows of few ids, so that neighbours often lie across rows
    texts = [None, "", "one", "the the the", *(prose(k % 5, 25 + k) for k in range(40))]
    model, others = class_lm.train(docs(spark, texts))
    common = {w: int(model.of[k]) for k, w in enumerate(model.vocab.words, 1)} | {None: int(model.of[0])}
    rare = {bytes(r["word"]): r["class"] for r in others.collect()}
    of, k = common | rare, class_lm.CLASSES
    assert len(common) + len(rare) == model.vocab.types and all(0 <= c < k for c in of.values())
    assert bool(rare) == (frequent == 12)

    def steps(text):
        tokens = [None, *(w.lower().encode() for w in words(text or "")), None]
        return [(common.get(a, k), b) for a, b in zip(tokens, tokens[1:])]

    pairs = [p for t in texts for p in steps(t)]
    counts, joint, history = Counter(w for _, w in pairs), Counter((a, of[w]) for a, w in pairs), Counter(a for a, _ in pairs)
    total = [sum(n + 0.1 for w, n in counts.items() if of[w] == c) + 0.1 for c in range(k)]

    def probability(before, word):
        after = [(joint[before, c] + total[c] / sum(total)) / (history[before] + 1) for c in range(k)]
        if word in of:
            return after[of[word]] * (counts[word] + 0.1) / total[of[word]]
        return sum(p * 0.1 / t for p, t in zip(after, total))

    for before in (0, k):
        assert sum(probability(before, w) for w in [*of, b"unseen"]) == pytest.approx(1)
    asked = [*texts, "unseen words and the unseen", prose(9, 50)]
    for r in class_lm.score(docs(spark, asked), model, others).collect():
        assert r["score"] == pytest.approx(sum(math.log10(probability(*p)) for p in steps(asked[r["doc_id"]])))


def test_words_beyond_the_frequent_ones_join_the_class_of_their_kind(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "FREQUENT", 60)
    monkeypatch.setattr(class_lm, "CLASSES", 4)
    # Made-up sentences: nouns follow determiners and verbs follow nouns; the rare ones stand in one sentence each.
    common = [" ".join(f"det{(i + j) % 5} noun{i * j % 11} verb{(i + 2 * j) % 7}" for j in range(12)) for i in range(60)]
    rare = [f"det{i % 5} rarenoun{i} verb{i % 7} det{i % 3} noun{i % 11} rareverb{i} det1" for i in range(40)]
    _, others = class_lm.train(docs(spark, common + rare))
    kinds = Counter((r["word"][:8], r["class"]) for r in others.collect() if r["word"].startswith(b"rare"))
    top = {kind: max((n, c) for (k, c), n in kinds.items() if k == kind) for kind in (b"rarenoun", b"rareverb")}
    assert top[b"rarenoun"][0] >= 36 and top[b"rareverb"][0] >= 36 and top[b"rarenoun"][1] != top[b"rareverb"][1]


def test_tasks_take_texts_in_small_batches(spark):
    vocab = class_lm.Vocabulary([b"a", b"b"], np.array([1, 5000, 5000]), 10_001, 3)
    longest = max(len(r["ids"]) for r in class_lm.word_ids(docs(spark, ["a b " * 5000]), vocab).collect())
    assert 10_000 * longest * 4 < 4 << 20  # bytes of the 10,000 rows that Spark hands to a task at once


def test_rare_words_are_placed_by_the_word_after_them_too(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "FREQUENT", 20)
    monkeypatch.setattr(class_lm, "CLASSES", 4)
    monkeypatch.setattr(class_lm, "CHUNK", 1)  # every row ends after one pair of words
    # Made-up sentences: rare words of both kinds follow the same word, and differ only in what follows them.
    common = ["it a x a x a x", "it b y b y b y"] * 50
    rare = [f"it left{i} x a x" if i % 2 else f"it right{i} y b y" for i in range(40)]
    _, others = class_lm.train(docs(spark, common + rare))
    classes = {(bytes(r["word"])[:4], r["class"]) for r in others.collect()}
    assert len(classes) == 2 and len({c for _, c in classes}) == 2


def test_a_task_passes_on_one_row_for_many_words(spark):
    texts = [prose(k % 7, 200) for k in range(40)]
    vocab = class_lm.vocabulary(class_lm.word_counts(docs(spark, texts)), len(texts))
    ids = class_lm.word_ids(docs(spark, texts).coalesce(2), vocab)
    n_ids = len(vocab.counts)
    rows = class_lm._sums_of_frequent(ids, np.zeros(n_ids + 1, int), np.arange(n_ids)).collect()
    assert len(rows) <= 2 * math.ceil(n_ids / class_lm.PART) < n_ids / 50
    assert sum(sum(r["n"]) for r in rows) == 2 * 201 * 40  # each word and end of text, with the one before it


def test_lower_words_reads_words_as_defined():
    texts = [None, "", " ", "The  END ", "\x0bÉté\x1cA\x85b\u2003C\x0c", "x" * 50, None, "a B " * 20]
    want = [[w.encode().lower() for w in words(t)] for t in texts]
    for size in (1, 30, 1 << 24):
        parts = list(lower_words(pa.array(texts, pa.string()), size))
        assert [t for p in parts for t in p.to_pylist()] == want
    assert len(parts) == 1 and list(lower_words(pa.array([], pa.string()))) == []
