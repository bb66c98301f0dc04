import re

from dasymetry.llm import decontaminate as dc
from dasymetry.llm.queries import benchmark_overlap
from tests.llm.helpers import SCHEMA, docs, prose


def plain_words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_hits(text, items, window=10):
    w, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        v = plain_words(item)
        size = min(window, len(v))
        windows = {tuple(v[i:i + size]) for i in range(len(v) - size + 1)} if v else set()
        for p in range(len(w) - size + 1 if v else 0):
            if tuple(w[p:p + size]) in windows:
                hit.update(range(p, p + size))
                found.add(item_id)
    return len(w), len(hit), found


def test_word_counts_hits_and_items_match_brute_force(spark, tmp_path):
    a, b = prose(11, 40), prose(12, 25)
    items = [(1, a), (2, b), (3, "short Item"), (4, ""), (5, None), (6, a), (10, "the the the the the the the the the the the")]
    texts = [None, "", "?!", a, b.upper().replace(" ", " - "), prose(1, 30) + " " + a[20:120] + " x " + b,
             " ".join(a.split()[:9]), "a short, item.", "the " * 500, prose(2, 2000), " ".join(a.split()[5:]) + " " + a]
    docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for r in benchmark_overlap(spark, str(tmp_path)).collect():
        n, hit, found = plain_hits(texts[r["doc_id"]], items)
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (n, hit, len(found), hit > 0), r


def test_matches_are_maximal_and_shards_do_not_change_them(monkeypatch):
    import pyarrow as pa

    item = prose(4, 30)
    w = item.split()
    texts = pa.array(["a b " + " ".join(w[3:20]) + " c", item, None, " ".join(w[3:20])])
    whole = dc.find_matches(texts, dc.TestItems([("i", item.encode())], 10)).to_pylist()
    assert whole[0]["matches"] == [{"start": 2, "end": 19, "item_id": "i", "item_start": 3}]
    monkeypatch.setattr(dc, "SHARD_WORDS", 5)
    assert dc.find_matches(texts, dc.TestItems([("i", item.encode())], 10)).to_pylist() == whole


def test_blocks_of_items_find_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(i, prose(i, 20)) for i in range(6)], "item_id long, text string")
    d = docs(spark, [prose(i, 20) + " " + prose(i + 1, 20) for i in range(8)] + ["clean", None])
    kept = sorted(r["doc_id"] for r in dc.without_benchmark(d, items).collect())
    monkeypatch.setattr(dc, "BLOCK_WORDS", 10)
    assert kept == sorted(r["doc_id"] for r in dc.without_benchmark(d, items).collect()) == [6, 7, 8, 9]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.without_benchmark(docs(spark, ["a b", None]), none).count() == 2
    assert dc.without_benchmark(spark.createDataFrame([], SCHEMA), none).count() == 0
