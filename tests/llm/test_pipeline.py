import corpus_pipeline
from tests.llm.helpers import SCHEMA, docs, prose


def test_stages_drop_what_they_should_and_keep_clean_documents(spark, tmp_path):
    test_item = prose(77, 30)
    rows = [(i, prose(i, 60 + i), ["en", "de", None][i % 3], "ab"[i % 2], 1) for i in range(1, 61)]
    rows += [(100, prose(5, 65), "en", "a", 1), (101, prose(90, 20) + " " + test_item, "en", "b", 1),
             (102, "12 34", "en", "a", 1), (103, None, None, None, 1)]
    rows += [rows[6], rows[6], (7, prose(5, 65), "de", "b", 1), (None, prose(9, 69), "en", "a", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, test_item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema == spark.read.parquet(f"{tmp_path}/documents.parquet").schema, name
    assert sorted(r["doc_id"] for r in docs.collect()) == list(range(1, 61))
    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in final} <= set(range(1, 61)) and {r["shard"] for r in final} == set(range(24))


def test_documents_without_any_language_label_are_kept(spark, tmp_path):
    rows = docs(spark, [prose(1, 30), "été", "12 34", "", None], lang=None)
    kept = corpus_pipeline.with_language(spark, rows, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]


def test_ids_can_be_text(spark, tmp_path):
    rows = docs(spark, [prose(1, 30), prose(1, 30), prose(2, 30), None]).selectExpr(
        "if(doc_id = 2, NULL, 'page-' || doc_id) AS doc_id", "text", "lang", "source", "n_chars")
    kept = corpus_pipeline.without_near_duplicates(spark, rows, str(tmp_path))
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["None", "page-0", "page-3"]
