import random
from itertools import combinations

from alarmscope.llm import shingle_overlap


def plain_sets(texts, size):
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    return sets


def plain_groups(sets, percent):
    """Smallest reachable id by comparing all pairs."""
    root = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sorted(sets), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_report_equals_comparing_all_pairs(spark, sf001, real_texts):
    sets = plain_sets(real_texts, 3)
    groups = plain_groups(sets, 85)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in shingle_overlap.overlap_report(spark, sf001).collect()}
    assert got == {i: (len(sets[i]), groups[i], groups[i] == i) for i in sets}


def test_large_groups_in_one_block_and_in_many(spark, make_docs):
    """Copies of one text with ever more words changed, some linked only through others."""
    dice = random.Random(5)
    word = lambda: f"w{dice.randrange(10 ** 6)}"
    base, texts = [word() for _ in range(120)], []
    for changes in [0, 1, 2, 3, 4, 5, 6, 8, 10] * 12:
        copy = list(base)
        for _ in range(changes):
            copy[dice.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    for _ in range(40):  # a chain, each a little further from the first
        base = list(base)
        base[dice.randrange(len(base))] = word()
        texts.append(" ".join(base))
    docs = make_docs(texts)
    for percent in (80, 85):
        want = plain_groups(plain_sets(dict(enumerate(texts)), 5), percent)
        assert 1 < len(set(want.values())) < len(texts)
        for block in (500, 2_000_000):
            rows = shingle_overlap.overlap_groups(docs, percent=percent, block_shingles=block).collect()
            assert {r.doc_id: r.component_id for r in rows} == want


def test_every_pair_within_the_distance_shares_a_key():
    dice = random.Random(2)
    for percent in (70, 80, 85, 95):
        errors = shingle_overlap.most_errors(percent)
        masks = shingle_overlap._key_masks(errors)
        for _ in range(300):
            wrong = set(dice.sample(range(shingle_overlap.POSITIONS), errors))
            assert any(not any(kept >> p & 1 and chunk * shingle_overlap.CHUNK + p in wrong for p in range(shingle_overlap.CHUNK))
                       for chunk, kept in masks)


def test_odd_rows(spark, make_docs):
    docs = make_docs([(5, "a b c d e f"), (5, "a b c d e f"), (2, "A B\tC  d\ne f"), (7, None), (3, ""), (9, " \n"), (4, "a b"), (1, "a B"),
                      (None, "a b c d e f"), (None, "alone here"), (None, None), (6, "same id"), (6, "other text")])
    rows = shingle_overlap.overlap_groups(docs.withColumn("node", docs.text).withColumn("key", docs.text)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in rows) == sorted(
        [("5", 2, "2"), ("5", 2, "2"), ("2", 2, "2"), ("7", 0, "7"), ("3", 0, "3"), ("9", 0, "9"), ("4", 1, "1"), ("1", 1, "1"),
         ("None", 2, "2"), ("None", 1, "None"), ("None", 0, "None"), ("6", 1, "6"), ("6", 1, "6")])
    assert shingle_overlap.overlap_groups(make_docs([])).count() == 0
    assert shingle_overlap.overlap_groups(make_docs(["one text only, long enough"])).first().component_id == 0
