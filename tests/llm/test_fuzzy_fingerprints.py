import hashlib
import random

from pyspark.sql import functions as F

from alarmscope.llm import fuzzy_fingerprints


def plain_rows(texts):
    """Id, length and digest of the edited copy, by walking the documents one by one."""
    order = sorted(texts, reverse=True)
    out = {}
    for i, following in zip(order, order[1:] + order[:1]):
        text, third = texts[i] or "", len(texts[i] or "") // 3
        edited = text[:len(text) - third] + (texts[following] or "")[:third]
        out[i] = len(text), hashlib.sha256(edited.encode()).hexdigest()
    return out


def test_report_pairs_each_document_with_the_next(spark, sf001, real_texts):
    rows = fuzzy_fingerprints.fingerprint_report(spark, sf001).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in rows} == plain_rows(real_texts)
    order = sorted(real_texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    alike = [r for r in rows if real_texts[r.doc_id] == real_texts[following[r.doc_id]]]
    other = sorted(r.near_next for r in rows if r not in alike)
    assert all(r.near_next == 1 for r in alike)
    long = sorted(r.near_edited for r in rows if r.n_chars > 200)
    assert long[len(long) // 2] > 0.55 and long[len(long) // 10] > 0.4
    assert other[len(other) // 2] < 0.25


def test_equal_texts_have_equal_fingerprints_wherever_they_stand():
    dice = random.Random(1)
    texts = ["".join(dice.choices("abcdé \n", k=n)).encode() for n in (0, 1, 2, 7, 40, 300, 5000, 70_000)]
    alone = [fuzzy_fingerprints.fingerprints([t])[0] for t in texts]
    assert fuzzy_fingerprints.fingerprints(texts * 2) == alone * 2


def test_likeness(spark):
    rows = [("4:abcd:ab", "4:abcd:ab", 1.0), ("4:abcd:ab", "4:abcx:xy", 0.75), ("4:abcd:ab", "8:ab:c", 1.0),
            ("8:ab:c", "4:abcd:ab", 1.0), ("4:abcd:ab", "16:abcd:ab", 0.0), ("4::", "4:ab:c", 0.0)]
    got = spark.createDataFrame(rows, "a string, b string, want double") \
        .select("want", fuzzy_fingerprints.likeness(F.col("a"), F.col("b")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_odd_rows(make_docs):
    rows = fuzzy_fingerprints.edit_sensitivity(make_docs([(4, None), (4, None), (None, "abcdefghi"), (9, "xyzxyz")])).collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in rows) == sorted(
        [("4", 0, digest("")), ("4", 0, digest("")), ("None", 9, digest("abcdefxyz")), ("9", 6, digest("xyzx"))])
    assert fuzzy_fingerprints.edit_sensitivity(make_docs([])).count() == 0
    alone = fuzzy_fingerprints.edit_sensitivity(make_docs(["abcdef"])).first()
    assert alone.edited_sha256 == digest("abcdab") and alone.near_next == 1
