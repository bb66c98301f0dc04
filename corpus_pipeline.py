"""From raw documents to training shards.

Each stage takes the session, the documents that the stage before it kept and
the folder of input tables, and returns the documents to go on with. Stages are
written as Parquet and read again, so a stage that fails can start over from
what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dasymetry.llm import decontaminate, language, mixing, ring, simhash
from dasymetry.llm.text import documents, stored
from dasymetry.sources.tables import table_path


def with_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without text or without a letter.

    Without any labelled document no language is known, and all texts with letters stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    found = language.identified(model, F.col("text"), docs)
    return docs.where(found["lang_pred"] != language.UNDETERMINED)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Documents without an id come after all others. Rows that share an id are
    told apart by their text, and repeated rows leave one.
    """
    none = F.lit("0").cast(docs.schema["doc_id"].dataType)  # ids can be numbers or text
    key = F.struct(F.col("doc_id").isNull().alias("none"), F.coalesce("doc_id", none).alias("id"),
                   F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("_key", key)
    groups = simhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle=3, max_bits=2)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(table_path(base, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for; repeats are rows of their own."""
    copies = mixing.mix(docs).where("copies > 0")
    return copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with the shard they belong to and their place in it."""
    return ring.assign_shards(docs, 24)


STAGES = [
    ("language", with_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents(spark, base)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"pipeline-{name}")
    return docs
