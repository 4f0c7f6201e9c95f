import random

from xxhash import xxh64_intdigest

from alarmscope.llm import near_duplicates
from alarmscope.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest reachable id by comparing all pairs."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin(prints[a] ^ prints[b]).count("1") <= 2 and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_report_equals_comparing_all_pairs(spark, sf001, real_texts):
    prints = {i: plain_fingerprint(t) for i, t in real_texts.items()}
    groups = plain_groups(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates.near_duplicate_report(spark, sf001).collect()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


def test_crowded_and_ordinary_keys_give_the_same_groups(spark):
    dice = random.Random(3)
    prints = {}
    for seed in range(12):  # chains of fingerprints, each a bit or two from the last
        value = dice.getrandbits(64)
        for _ in range(25):
            prints[len(prints)] = value
            value ^= 1 << dice.randrange(64) | 1 << dice.randrange(64)
    prints = {i: v for v, i in {v: i for i, v in reversed(prints.items())}.items()}
    table = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in prints.items()], "node long, fingerprint long")
    want = plain_groups(prints)
    for limit in (1, 8, 20_000):
        links = near_duplicates.fingerprint_links(table, compared_together=limit)
        got = {r.node: r.component for r in connected_components(links).collect()}
        assert {i: got.get(i, i) for i in prints} == want


def test_one_bit_distance(spark):
    table = spark.createDataFrame([(0, 0), (1, 1), (2, 3), (3, 12), (4, 1 << 40)], "node long, fingerprint long")
    for limit in (1, 100):
        links = near_duplicates.fingerprint_links(table, max_bits=1, segments=3, compared_together=limit)
        got = {r.node: r.component for r in connected_components(links).collect()}
        assert got == {0: 0, 1: 0, 2: 0, 4: 0}


def test_odd_rows(make_docs):
    docs = make_docs([(5, "a b c d"), (5, "a b c d"), (2, "A B\tC  d"), (7, None), (3, ""), (9, " \n"), (None, "a b c d"), (None, "alone here")])
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == sorted(
        [("5", "2"), ("5", "2"), ("2", "2"), ("7", "3"), ("3", "3"), ("9", "3"), ("None", "2"), ("None", "None")])
    assert near_duplicates.near_duplicate_groups(make_docs([])).count() == 0
    kept = near_duplicates.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "None", "None"]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 4), (9, 8), (8, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in (7, *range(200, 260))}, 8: 8, 9: 8}
