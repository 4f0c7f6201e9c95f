from itertools import product

import numpy as np
from pyspark.sql import functions as F

from alarmscope.llm import languages
from alarmscope.llm.chains import forward_backward


def test_forward_backward_equals_summing_over_all_paths():
    dice = np.random.default_rng(2)
    move, start = dice.random((3, 3)), dice.random(3)
    sizes = [4, 0, 1, 5, 4]
    first = np.cumsum([0, *sizes])
    emit = dice.random((first[-1], 3))
    got = forward_backward(emit, first, move, start, moves=True)
    moves = np.zeros((3, 3))
    for s, n in enumerate(sizes):
        e = emit[first[s]:first[s + 1]]
        weights = {path: np.prod([start[path[0]] if n else 1, *(e[i, k] for i, k in enumerate(path)), *(move[a, b] for a, b in zip(path, path[1:]))])
                   for path in product(range(3), repeat=n)}if n else {(): 1.0}
        total = sum(weights.values())
        assert np.isclose(got.log_sum[s], np.log(total))
        for i in range(n):
            assert np.allclose(got.likely[first[s] + i], [sum(w for p, w in weights.items() if p[i] == k) / total for k in range(3)])
        for path, w in weights.items():
            for a, b in zip(path, path[1:]):
                moves[a, b] += w / total
    assert np.allclose(got.moves, moves)


def test_held_out_documents_and_code_switches(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = languages.language_report(spark, sf01).join(docs, "doc_id").select("held_out", "lang", "lang_pred", "score", "text").collect()
    held_out = [r for r in found if r.held_out]
    assert len(found) == docs.count() and 150 < len(held_out) < 350
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    tagger = languages.train_on(docs)
    words = {x: next(r.text for r in held_out if r.lang == x and len(r.text) > 600).split()[5:35] for x in ("de", "es")}
    mixed = spark.createDataFrame([(" ".join(words["de"] + words["es"]),)], "text string")
    spans = mixed.select(languages.language_spans(F.col("text"), tagger)).first()[0]
    label = [s.lang for s in spans for _ in range(s.first, s.last + 1)]
    assert len(label) == 60 and np.mean([a == b for a, b in zip(label, ["de"] * 30 + ["es"] * 30)]) > 0.9


def test_odd_rows(spark, make_docs):
    docs = make_docs(["the one and the other", "der eine und der andere", None, "", "12 + 3 = !", "the one", "\n\n x"]) \
        .withColumn("lang", F.when(F.col("doc_id") == 1, "de").when(F.col("doc_id") == 6, None).otherwise("en"))
    tagger = languages.train_on(docs)
    rows = {r.doc_id: r.f for r in docs.select("doc_id", languages.text_language(F.col("text"), tagger).alias("f")).collect()}
    assert [rows[i].lang for i in range(6)] == ["en", "de", "und", "und", "und", "en"]
    assert rows[2].score == 0 and rows[6].lang in ("en", "de")
    assert languages.with_language(docs, docs).columns == docs.columns
    empty = languages.train_on(make_docs([]))
    assert docs.select(languages.text_language(F.col("text"), empty).alias("f")).where("f.lang = 'und'").count() == 7


def test_documents_without_any_label_stay(make_docs):
    docs = make_docs(["the one and the other", None, "", "12 + 3 = !", "der eine"]).withColumn("lang", F.lit(None).cast("string"))
    kept = languages.with_language(docs, docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 4}


def test_missing_labels_are_filled_in(make_docs):
    texts = ["the one and the other of them", "der eine und der andere", "the other one and the one", "der andere und der eine", "12"]
    docs = make_docs(texts).withColumn("lang", F.when(F.col("doc_id") == 0, "en").when(F.col("doc_id") == 1, "de"))
    assert {r.doc_id: r.lang for r in languages.with_language(docs, docs).collect()} == {0: "en", 1: "de", 2: "en", 3: "de"}


def test_a_label_that_the_text_contradicts_gives_way(make_docs):
    # Made-up texts; the last two carry each other's label.
    english, german = "the one and the other of them went to that house", "der eine und der andere von ihnen ging in das haus"
    labelled = make_docs([english, german] * 20).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en").otherwise("de"))
    docs = make_docs([english, german, german, english]).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en").otherwise("de"))
    assert {r.doc_id: r.lang for r in languages.with_language(docs, labelled).collect()} == {0: "en", 1: "de", 2: "de", 3: "en"}
