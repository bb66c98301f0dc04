import random

import xxhash

from dasymetry.llm import simhash
from dasymetry.llm.components import connected_components
from tests.llm.helpers import docs, prose, words


def plain_fingerprint(text):
    w = words("".join(c.lower() if c.isascii() else c for c in text or ""))
    features = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(f, seed=42) for f in features]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(fingerprints, max_bits):
    """Smallest position reachable over pairs within `max_bits`, by comparing all pairs."""
    label = list(range(len(fingerprints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(fingerprints):
            for j, b in enumerate(fingerprints):
                if (a ^ b).bit_count() <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_and_groups_match_brute_force(spark):
    base = prose(1, 400)
    texts = [None, "", " \t", "one", "One two", "Ünï Çode Ünï", base, base.upper(), base + " tail",
             *(" ".join([*base.split()[:k], "edited", *base.split()[k + 1:]]) for k in range(0, 400, 20)), *(prose(s, 60) for s in range(30)),
             "again and again " * 300]
    rows = sorted(simhash.near_duplicates(docs(spark, texts)).collect())
    expected = [plain_fingerprint(t) for t in texts]
    assert [int(r["fingerprint"], 16) for r in rows] == expected
    assert [r["component_id"] for r in rows] == groups(expected, 2)


def test_long_text_is_read_in_pieces():
    text = prose(3, 5000)
    whole = simhash.fingerprint(text.encode())
    pieces = simhash.word_lists
    try:
        simhash.word_lists = lambda t: pieces(t, 100)
        assert simhash.fingerprint(text.encode()) == whole
    finally:
        simhash.word_lists = pieces


def test_links_connect_exactly_the_close_fingerprints():
    rng = random.Random(5)
    for n in (2, 40, 400):  # short lists compare members, long ones look up flipped bits
        low = [rng.getrandbits(16) for _ in range(n)]
        members = list(dict.fromkeys((0x7EDC << 48) + x for x in low))
        label = {f: f for f in members}
        for link in simhash.spanning_links(members, [0, 1], 2):
            assert (link["a"] ^ link["b"]).bit_count() <= 2
            old, new = label[link["a"]], label[link["b"]]
            label = {f: new if r == old else r for f, r in label.items()}
        wanted = groups(members, 2)
        assert len(set(label.values())) == len(set(wanted))


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 30)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_no_documents(spark):
    assert simhash.near_duplicates(docs(spark, [])).collect() == []
