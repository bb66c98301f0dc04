"""Each corpus operator applied, with production settings, to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dasymetry.llm import (
    class_lm,
    credentials,
    decontaminate,
    hard_negatives,
    language,
    license_scan,
    line_quality,
    merkle,
    mixing,
    ring,
    simhash,
    substring_dedup,
    token_files,
)
from dasymetry.llm.text import documents, stored
from dasymetry.session import job_dir
from dasymetry.sources.tables import table_path


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents over 24 shards whose row counts differ by one at most.

    NULL texts count as no bytes; every document adds 8 bytes for its id.
    """
    rows = documents(spark, base, "doc_id", "text").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return ring.assign_shards(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document: SimHash of 3-word shingles, at most 2 differing bits."""
    return simhash.near_duplicates(documents(spark, base, "doc_id", "text"), shingle=3, max_bits=2)


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in a passage of 10 or more words of a benchmark item."""
    items = spark.read.parquet(table_path(base, "benchmark"))
    docs = documents(spark, base, "doc_id", "text")
    n_words, matches = decontaminate.benchmark_matches(items, "text", window=10)
    found = docs.select("doc_id", n_words.alias("n_words"), matches.alias("matches"))
    ids = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id", "n_words", decontaminate.words_covered("matches").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"))


def token_id_files(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as files of token ids and read each document's ids back from them.

    `tokenizer` is a byte-level BPE file; by default `byte_bpe_50k.json` in
    the folder that TOKENIZER_DIR names. Every document ends with id 2.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = stored(token_files.token_ids(documents(spark, base, "doc_id", "text"), tokenizer, end_id=2), "token-ids")
    path = job_dir(spark, "token-files")
    token_files.write_blocks(tokens, token_files.codebook(tokens), path)
    return token_files.read_blocks(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _held_out(share: int, remainder: int) -> Column:
    """True for about one document in `share`, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % share == remainder


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    docs = documents(spark, base, "doc_id", "text", "lang")
    model = language.train(docs.where(~_held_out(4, 2)))
    found = docs.select("doc_id", _held_out(4, 2).alias("held_out"),
                        language.identified(model, F.col("text"), docs).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def class_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Class-model log10 probability of every document; a tenth of the documents is held out from training."""
    docs = documents(spark, base, "doc_id", "text").withColumn("held_out", _held_out(10, 0))
    model, counts = class_lm.train(docs.where(~F.col("held_out")))
    return class_lm.score(docs, model, counts).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.vocab.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """License notices in all documents."""
    return license_scan.find_notices(documents(spark, base, "doc_id", "text"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes of every document."""
    return mixing.mix(documents(spark, base, "doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def leaked_credentials(spark: SparkSession, base: str) -> DataFrame:
    """Secrets and linked parts of credentials in every document, as kind:start:end."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = credentials.find_credentials(documents(spark, base, "doc_id", "text"))
    strong = [part.kind for part in credentials.PARTS if not part.weak]

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, strong),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(strong))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def text_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return line_quality.with_quality(documents(spark, base, "doc_id", "text", "source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def tamper_evident_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Merkle proof of every document, and whether it still leads to the root.

    As a trial of the proofs, about one document in seven has its recorded
    number of characters changed by one; their proofs must fail.
    """
    docs = documents(spark, base, "doc_id", "source", "lang", "n_chars", "text")
    changed = F.when(_held_out(7, 0), F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaf = merkle.fields_hash("doc_id", "source", "lang", "n_chars", "text")
    trial = merkle.fields_hash("doc_id", "source", "lang", changed, "text")
    return merkle.manifest(docs, leaf, presented=trial).withColumn(
        "folded_root", merkle.folded("presented", "path")).select(
        "doc_id", "leaf", "subroot", "root", merkle.siblings_hash("path").alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def embedding_hard_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Components are counted in 256ths, so that scores are exact. Some labels are
    noisy on purpose: every seventh row counts as the label after its own.
    Rows with a component that is not a finite number take no part.
    """
    rows = spark.read.parquet(table_path(base, "embeddings"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.where(finite).select(
        F.col("vec_id").alias("id"), label.alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return hard_negatives.mine(vectors, F.col("id") % 100 == 0)


def without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words left of every document without passages of 13 or more words that an earlier document holds."""
    return substring_dedup.without_repeats(documents(spark, base, "doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
