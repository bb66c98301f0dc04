"""Secrets in texts, with the parts of a credential linked to each other.

Labelled secrets, access key ids and long hexadecimal strings are reported
wherever they occur. Weaker parts - user names, unlabelled random strings,
service addresses - mean little alone. They are reported only when a
complementary part of a credential lies within SCOPE characters of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from dasymetry.llm.text import let, stored

#: Characters between two parts that can belong to one credential.
SCOPE = 300


@dataclass(frozen=True)
class Part:
    """A pattern, the part of a credential that it finds, and how long its last group must be."""

    kind: str
    pattern: str
    role: str
    weak: bool = False
    group: int = 0
    least: int = 0


PARTS = (
    Part("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         "secret", group=2, least=12),
    Part("access", r"AKIA[A-Z0-9]{14,}", "id"),
    Part("hex", r"[0-9a-f]{16,}", "secret"),
    Part("user", r"""(?i)\b(user|username|login|client_id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", "id", weak=True),
    Part("random", r"\b(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{24,}\b", "secret", weak=True),
    Part("endpoint", r"""https?://[^\s"'<>|]{4,}""", "endpoint", weak=True),
)


def _cuts(text: Column, part: Part) -> Column:
    """For each match in order: characters since the match before it, its length, and whether it counts."""
    pattern = F.lit(part.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    checked = F.regexp_extract_all(text, pattern, F.lit(part.group)) if part.group else matches
    cuts = let(F.transform(F.split(text, part.pattern), lambda s: F.length(s)), lambda between: let(checked, lambda groups: F.transform(
        matches, lambda m, k: F.struct(
            F.lit(part.kind).alias("kind"), k.alias("k"), between[k].alias("gap"), F.length(m).alias("length"),
            (F.length(groups[k]) >= part.least).alias("counts")))))
    return F.when(text.rlike(part.pattern), cuts).otherwise(
        F.array().cast("array<struct<kind:string,k:int,gap:int,length:int,counts:boolean>>"))


def _in_scope(spans: DataFrame) -> DataFrame:
    """Weak spans with a complementary part near them: a secret near an id or an endpoint, or the reverse.

    Spans meet in stretches of SCOPE characters, so a long text never pairs all
    its parts: a weak span in those that it covers, a part in those within
    SCOPE of it. Each weak span is returned once.
    """
    def stretches(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / SCOPE), F.floor(end / SCOPE)))

    near = spans.select(F.col("row").alias("at"), stretches(F.col("start") - SCOPE, F.col("end") + SCOPE).alias("stretch"),
                        F.col("start").alias("from"), F.col("end").alias("to"), (F.col("role") == "secret").alias("secret"))
    weak = spans.where("weak").withColumn("cell", stretches(F.col("start"), F.col("end")))
    return weak.join(near, (weak["row"] == near["at"]) & (weak["cell"] == near["stretch"])
                     & ((weak["role"] == "secret") != near["secret"])
                     & (near["from"] - weak["end"] <= SCOPE) & (weak["start"] - near["to"] <= SCOPE), "left_semi").drop(
        "cell").distinct()


def find_credentials(docs: DataFrame) -> DataFrame:
    """The columns of `docs` but `text`, with `spans` in order: array<struct<start, rank, kind, end>>.

    `start` and `end` count characters, end exclusive; `rank` is the kind's
    place in PARTS. Patterns match from the left without overlap, each kind on
    its own. NULL and empty texts have no spans; repeated rows stay repeated.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keep = F.struct(F.lit(0).alias("_always"), *(c for c in docs.columns if c not in ("text", "spans")))
    cut = stored(docs.select(F.monotonically_increasing_id().alias("row"), keep.alias("doc"),
                             F.concat(*(_cuts(text, part) for part in PARTS)).alias("cuts")), "credentials")
    before = Window.partitionBy("row", "kind").orderBy("k")
    kinds = docs.sparkSession.createDataFrame(
        [(p.kind, rank, p.role, p.weak) for rank, p in enumerate(PARTS)], "kind string, rank int, role string, weak boolean")
    placed = cut.select("row", F.explode("cuts").alias("cut")).select("row", "cut.*").withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(before)).where("counts").withColumn(
        "start", F.col("end") - F.col("length")).join(F.broadcast(kinds), "kind")
    spans = placed.where("not weak").unionByName(_in_scope(placed)).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return cut.select("row", "doc").join(spans, "row", "left").select(
        "doc.*", F.coalesce("spans", none).alias("spans")).drop("_always")
