import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from alarmscope.llm import sequence_model
from alarmscope.llm.packed import packed, unpacked


def tokens(text):
    return (text or "").encode().lower().split() + [b""]


def plain_base(texts, seen):
    counts = Counter(t for i in seen for t in tokens(texts[i]))
    n, v = sum(counts.values()), len(counts)
    return n, {i: (len(tokens(x)), sum(counts[t] > 0 for t in tokens(x)), sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens(x)))
               for i, x in texts.items()}


def test_report_has_exact_counts_and_beats_them_on_held_out_texts(spark, sf001, real_texts):
    seen = [i for i in real_texts if zlib.crc32(str(i).encode()) % 7 != 2]
    n, want = plain_base(real_texts, seen)
    rows = sequence_model.likelihood_report(spark, sf001).collect()
    assert len(rows) == len(want) and {r.train_tokens for r in rows} == {n}
    for r in rows:
        assert (r.n_tokens, r.n_known) == want[r.doc_id][:2] and r.held_out == (r.doc_id not in seen)
        assert math.isclose(r.base_score, want[r.doc_id][2], rel_tol=1e-9)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_probabilities_of_all_words_sum_to_one(spark, sf001):
    trained = sequence_model.trained(spark.read.parquet(f"{sf001}/documents.parquet"), F.lit(True), rounds=1)
    model, table = trained.model, trained.emissions().toPandas()
    assert np.allclose(model.move.sum(axis=1), 1) and np.isclose(model.start.sum(), 1)
    assert table["n"].sum() == model.tokens and len(table) == table["word"].nunique() == model.distinct
    emit = (table["n"].to_numpy()[:, None] + 1) * np.stack(table["lift"]) / (model.tokens + model.distinct + 1)
    assert np.allclose(emit.sum(axis=0) + 1 / (model.tokens + model.distinct + 1), 1, atol=1e-4)  # with one word unseen


def test_rare_words_have_emissions_of_their_own(make_docs):
    # Made-up words that end alike, each seen a few times on one of two subjects.
    texts = [" ".join(f"{'sea' if i % 2 else 'hill'}{(i * 7 + j) % 3000}ing" for j in range(60)) for i in range(400)]
    trained = sequence_model.trained(make_docs(texts), F.lit(True), rounds=1)
    assert trained.model.distinct > 2500
    assert len({tuple(np.round(r.lift, 5)) for r in trained.emissions().where("n < 10").collect()}) > 1000


def test_score_equals_summing_over_all_paths(make_docs):
    texts = ["a b a", "b", "c a", "a a b c", "b c", ""]
    docs = make_docs(texts)
    trained = sequence_model.trained(docs, F.lit(True), keep=("doc_id",), rounds=2)
    model, emit = trained.model, {}
    for r in trained.emissions().collect():
        emit[r.word] = (r.n + 1) * np.array(r.lift, float) / (model.tokens + model.distinct + 1)
    for r in trained.scores().collect():
        hashes = sequence_model._tokens(pa.array([texts[r.own.c0]]))[0].view(np.int64)
        total = 0.0
        for path in product(range(sequence_model.STATES), repeat=len(hashes)):
            chance = model.start[path[0]] * emit[hashes[0]][path[0]]
            for i in range(1, len(path)):
                chance *= model.move[path[i - 1], path[i]] * emit[hashes[i]][path[i]]
            total += chance
        assert math.isclose(r.score, math.log10(total), rel_tol=1e-5)


@pytest.mark.parametrize("stretch", [4, 128])
def test_one_round_counts_like_a_plain_forward_backward_pass(monkeypatch, stretch):
    monkeypatch.setattr(sequence_model, "STRETCH_TOKENS", stretch)
    monkeypatch.setattr(sequence_model, "SLICE_TOKENS", 2 * stretch)
    dice = np.random.default_rng(4)
    sizes, words, k = np.array([3, 1, 5, 4]), 6, sequence_model.STATES
    codes, lifts = dice.integers(0, words, 13), dice.uniform(0.5, 2, (words, k)).astype(np.float32)
    move, share = dice.dirichlet(np.ones(k), k), dice.dirichlet(np.ones(k))
    emitted, others = sequence_model._expected(codes, sizes, lifts, move, share)
    want, moves, starts, log = np.zeros((words, k)), np.zeros((k, k)), np.zeros(k), 0.0
    for at in range(0, 13, stretch):
        own = codes[at: at + stretch]
        ahead, back = [share * lifts[own[0]]], [np.ones(k)]
        for w in own[1:]:
            ahead.append(ahead[-1] @ move * lifts[w])
        for w in own[:0:-1]:
            back.insert(0, move @ (lifts[w] * back[0]))
        total = ahead[-1].sum()
        log += math.log10(total)
        for i, w in enumerate(own):
            want[w] += ahead[i] * back[i] / total
            starts += ahead[i] * back[i] / total * (at + i in (0, 3, 4, 9))
            if i:
                moves += np.outer(ahead[i - 1], lifts[w] * back[i]) * move / total
    assert np.allclose(emitted, want, atol=1e-4) and np.allclose(others[:k], moves, atol=1e-4)
    assert np.allclose(others[k], starts, atol=1e-4) and np.allclose(others[k + 1], want.sum(axis=0), atol=1e-4) and math.isclose(others[k + 2, 0], log, rel_tol=1e-4)


def test_odd_rows(make_docs):
    docs = make_docs([None, "", "one two", "one two", "unseen"]).select("doc_id", "text", "lang").selectExpr("*", "'mine' as score", "'x' as own", "'y' as `a.b`")
    rows = {r.doc_id: r for r in sequence_model.text_likelihood(docs, F.col("doc_id") < 4).collect()}
    assert [rows[i].n_tokens for i in range(5)] == [1, 1, 3, 3, 2] and rows[0].score == rows[1].score and rows[2].score == rows[3].score
    assert rows[4].n_known == 1 and (rows[4].lang, rows[4].own, rows[4]["a.b"]) == ("en", "x", "y")
    rows = sequence_model.text_likelihood(docs, F.lit(False)).collect()
    assert {(r.base_score, r.n_known) for r in rows} == {(0.0, 0)} and all(np.isfinite(r.score) for r in rows)
    assert sequence_model.text_likelihood(docs.where("false"), F.lit(True)).count() == 0


def test_text_blocks_are_not_shuffled_again(make_docs, capsys):
    trained = sequence_model.trained(make_docs(["one two", "two three"]), F.lit(True), rounds=1)
    trained.scores().explain()
    # Only the sums of words travel; the texts stay where they were written.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_words_travel_once_and_their_places_after_that():
    # Made-up hashes and counts; most words stand in one state nearly always.
    dice = np.random.default_rng(5)
    pool, told, want = np.unique(dice.integers(0, 1 << 64, 30000, np.uint64)), {}, Counter()
    for block in (3, 8):
        words = np.sort(dice.choice(pool, 20000, replace=False))
        seen = dice.geometric(0.4, len(words))
        told[block] = words, seen, seen[:, None] * dice.dirichlet(np.full(sequence_model.STATES, 0.02), len(words))
        want.update(dict(zip(words.tolist(), seen.tolist())))

    def exchanged(places):
        sent = pa.concat_tables([sequence_model._counts_by_word(b, words, places.get(b, []), seen, emitted, np.zeros(1), 3) for b, (words, seen, emitted) in told.items()])
        return sent, pa.concat_tables([sequence_model._summed_by_word(sent.filter(pc.equal(sent["bucket"], k))) for k in range(3)])

    of = lambda sums, block: sums.filter(pc.equal(sums["block"], block)).sort_by("bucket")
    first, sums = exchanged({})
    later, again = exchanged({b: of(sums, b)["places"].to_pylist() for b in told})
    assert again.equals(sums) and first.nbytes - later.nbytes > 4 * 40000
    both = np.zeros((len(pool), sequence_model.STATES))
    for words, _, emitted in told.values():
        both[np.searchsorted(pool, words)] += emitted
    for block, (words, _, _) in told.items():
        n, shares = sequence_model._answered(of(sums, block))
        assert n.tolist() == [want[w] for w in words.tolist()]
        assert np.allclose(n[:, None] * shares, both[np.searchsorted(pool, words)], atol=1e-3)
    assert sum(sums["known"].to_pylist()) == len(want)


@pytest.mark.parametrize("kind", [np.uint16, np.uint32, np.int64, np.uint64])
def test_packed_numbers_come_back(kind):
    most = np.iinfo(kind).max
    for numbers in ([], [0], [most, 0, 1, most - 1]):
        back = unpacked(packed(np.array(numbers, kind)), kind)
        assert back.dtype == kind and back.tolist() == numbers
