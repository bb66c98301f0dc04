from hashlib import sha256

import pytest

from dasymetry.llm import merkle
from tests.llm.helpers import SCHEMA


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def record_hash(*fields):
    return H(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes):
    """Root of a list of hashes, and for each of them its siblings on the way up."""
    paths, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 2, len(nodes))) for k in range(0, len(nodes), 2)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    paths[leaf] += [nodes[other] for other in run if other != k]
        members = [[leaf for k in run for leaf in members[k]] for run in runs]
        nodes = [H(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def plain_manifest(rows):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, record_hash(*row)))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: climb([leaf for _, _, leaf in sorted(by_lang[lang])]) for lang in langs}
    root, upper = climb([trees[lang][0] for lang in langs])
    return sorted((leaf, trees[lang][0], root, H(*path, *above)) for lang, above in zip(langs, upper, strict=True)
                  for (_, _, leaf), path in zip(sorted(by_lang[lang]), trees[lang][1], strict=True))


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_manifest_matches_brute_force(spark, monkeypatch, bits):
    monkeypatch.setattr(merkle, "BITS", bits)
    sizes = {"en": 21, "de": 1, None: 6, "": 2, "Ärger": 4}
    rows = [(i, f"text {i} é" if i % 5 else None, lang, "s", i) for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "no id", "en", None, None), (3, "text 3 é", "en", "s", 3), (3, "same id", "en", "s", 7)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS tree", "1 AS rank", "'y' AS node")
    fields = ("doc_id", "text", "lang", "source", "n_chars")
    found = merkle.manifest(docs, merkle.fields_hash(*fields), presented=merkle.fields_hash(*fields[:-1], docs["n_chars"] + 1))
    got = found.select("leaf", "subroot", "root", merkle.siblings_hash("path"), merkle.folded("leaf", "path"),
                       merkle.folded("presented", "path"), "doc_id").collect()
    assert sorted(tuple(r)[:4] for r in got) == plain_manifest(rows)
    assert all(r[4] == r["root"] for r in got)
    assert [r["doc_id"] for r in got if r[5] == r["root"]] == [None]  # only the record without a number stays the same


def test_empty_table_and_single_document(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert merkle.manifest(empty, merkle.fields_hash("text")).collect() == []
    one = merkle.manifest(spark.createDataFrame([(1, "a", "en", "s", 1)], SCHEMA), merkle.fields_hash("text")).first()
    assert one["leaf"] == one["subroot"] == one["root"] == record_hash("a")
    assert one["path"] == []
