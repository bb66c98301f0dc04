from dasymetry.llm import language
from dasymetry.llm.queries import document_languages
from tests.conftest import data_dir
from tests.llm.helpers import SCHEMA, docs


def test_held_out_accuracy(spark):
    labels = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").collect()}
    held_out = [r for r in document_languages(spark, data_dir("sf0.01")).collect() if r["held_out"]]
    right = sum(r["lang_pred"] == labels[r["doc_id"]] for r in held_out)
    assert len(held_out) > 200 and right >= 0.98 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in held_out)


def test_unseen_words_fall_back_to_ngrams_and_odd_texts_are_undetermined(spark):
    rows = [(i, f"the mother and father of {w}ing went there", "en", None, 1) for i, w in enumerate("abcdefgh")]
    rows += [(9 + i, f"die mutter und der vater von {w}ung gingen", "de", None, 1) for i, w in enumerate("abcdefgh")]
    model = language.train(spark.createDataFrame([*rows, (99, None, "en", None, 1), (98, "x", None, None, 1)], SCHEMA))
    texts = ["singing thing", "zeitungung", None, "", "12 ²½ !", "the " * 50_000, "Ωμέγα"]
    d = docs(spark, texts)
    got = d.select("doc_id", language.identified(model, d["text"], d).alias("f")).orderBy("doc_id").select("f.*").collect()
    assert [r["lang_pred"] for r in got[:6]] == ["en", "de", "und", "und", "und", "en"]
    assert got[6]["lang_pred"] in ("en", "de")


def test_more_unseen_words_than_are_remembered(monkeypatch):
    import numpy as np

    grams = {"a": 0, "b": 1}
    model = language.LanguageModel(["x", "y"], {}, np.zeros((0, 2)), grams, np.log([[0.9, 0.1], [0.1, 0.9]]))
    whole = language.Identifier(model).identify("aa ab aaa aab aaab")
    monkeypatch.setattr(language, "REMEMBERED", 2)
    few = language.Identifier(model).identify("aa ab aaa aab aaab")
    assert few[0] == whole[0] == "x" and abs(few[1] - whole[1]) < 1e-9


def test_no_labels(spark):
    d = docs(spark, ["some text"], lang=None)
    assert d.select(language.identified(language.train(d), d["text"], d).alias("f")).first()["f"]["lang_pred"] == "und"
