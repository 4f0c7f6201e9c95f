import random
import re
from collections import Counter, defaultdict

import pytest

from alarmscope.llm import collocations


def plain(rows, max_words=3, min_count=10, enclosed=50, top=2000):
    """All phrases of all lengths in one count per language."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        totals[lang] += 0
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode()):
            words = re.findall(rb"[^\x20\x09]+", piece.lower())
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, seen in counts.items():
        candidates = {p: a for p, a in seen.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i:i + size]] = max(longer[p[i:i + size]], a)
        ranked = []
        for p, a in candidates.items():
            if 100 * longer[p] < enclosed * a:
                score, k = min((1_000_000 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, b" ".join(p), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def test_report_equals_counting_everything(spark, sf01):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("text", "lang").collect()]
    assert sorted(map(tuple, collocations.collocation_report(spark, sf01).collect())) == plain(rows)


@pytest.mark.parametrize("shards, bits, max_words", [(1, 1 << 20, 3), (3, 64, 4), (5, 1 << 12, 2)])
def test_shards_and_full_bitmaps_change_nothing(spark, shards, bits, max_words):
    dice = random.Random(shards)
    words = ["new", "york", "City", "of", "é", "state-wide", "a\tb", "x.", "ad hoc", "\n", "end!"]
    rows = [(" ".join(dice.choice(words[:dice.randrange(2, 12)]) for _ in range(dice.randrange(30))), dice.choice(["en", "fr", None])) for _ in range(120)]
    rows += [(None, "en"), ("", None), (" . ", "de"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as n", "2 as size", "lang as lang_key")
    got = collocations.collocations(docs, max_words=max_words, min_count=4, top=40, shards=shards, bitmap_bits=bits)
    assert sorted(map(tuple, got.collect())) == plain(rows, max_words, 4, top=40)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
