import hashlib
from collections import defaultdict

import numpy as np

from alarmscope.llm import line_dedup


def plain_key(line):
    key = "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    return key if len(key) >= 10 else None


def plain_dedup(texts):
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[plain_key(line)].add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if plain_key(x) is None or i == min(holders[plain_key(x)])]
        out[i] = len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()
    return out


def rows(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_report_equals_plain_python(spark, sf001, real_texts):
    assert rows(line_dedup.line_dedup_report(spark, sf001)) == plain_dedup(real_texts)


def test_deleting_a_document_gives_its_lines_back(spark, make_docs):
    texts = {1: "Shared line one\nown text of one", 2: "  shared LINE one\t\nown text of two", 3: "shared line one\nshort\nshort",
             4: None, 5: "", 6: "élan vital\nown text of two"}
    docs = make_docs(list(texts.items()))
    text_of = lambda index, docs=docs: {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, index).collect()}
    whole = line_dedup.index_documents(docs)
    assert text_of(whole) == {1: texts[1], 2: "own text of two", 3: "short\nshort", 4: "", 5: "", 6: "élan vital"}
    ids = lambda *x: spark.createDataFrame([(i,) for i in x], "doc_id long")
    without = whole.delete(ids(1, 77))
    left = docs.where("doc_id <> 1")
    assert text_of(without, left)[2] == texts[2]
    assert text_of(without, left)[3] == "short\nshort"
    # Inserted again, in two steps, everything is as before.
    again = without.delete(ids(6)).insert(line_dedup.line_references(docs.where("doc_id = 6")))
    again = again.insert(line_dedup.line_references(docs.where("doc_id <= 2")))
    assert text_of(again) == text_of(whole)
    assert {tuple(r) for r in again.references.collect()} == {tuple(r) for r in whole.references.collect()}


def test_rows_without_id_or_with_a_common_one(make_docs):
    docs = make_docs([(1, "the same long line"), (1, "the same long line"), (None, "the same long line")])
    got = line_dedup.drop_repeated_lines(docs, line_dedup.index_documents(docs)).collect()
    assert [r.n_dropped for r in got] == [0, 0, 0]
    assert line_dedup.drop_repeated_lines(make_docs([]), line_dedup.index_documents(make_docs([]))).count() == 0


def test_cuckoo_filter():
    dice = np.random.default_rng(1)
    hashes = np.unique(dice.integers(0, 1 << 63, 60_000, dtype=np.uint64) * np.uint64(2))
    one, other = hashes[::2], hashes[1::2]
    f = line_dedup.CuckooFilter.sized_for(len(hashes))
    f.add(one)
    assert f.contains(one).all() and f.contains(other).mean() < 0.001
    f.add(other)
    assert f.contains(hashes).all()
    f.remove(one)
    assert f.contains(other).all() and f.contains(one).mean() < 0.001
    assert np.count_nonzero(f.slots) == len(other)
