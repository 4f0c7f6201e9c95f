"""Operators on tables whose other columns are called like the operators' own."""

import time

from pyspark.sql import functions as F

from alarmscope.llm import contamination, fuzzy_fingerprints, line_dedup, links, pseudonyms, quality

CLASHING = ["_id", "_mark", "id", "mark", "of", "_of", "dropped", "rest", "_rest", "new", "_new", "_label", "_text", "hits", "n"]


def test_clashing_columns_stay(spark, make_docs):
    # Made-up documents; one repeats a benchmark item and all share a line.
    item = "one two three four five six seven eight nine ten eleven"
    docs = make_docs([f"a line that all share\nown {i}\njoe{i}@example.com" for i in range(3)] + [item])
    docs = docs.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in CLASHING))
    def unharmed(result, rows):
        got = result.collect()
        assert len(got) == rows and set(docs.columns) <= set(result.columns)
        assert all(r[name] == f"{name} {r.doc_id}" for r in got for name in CLASHING)
        return {r.doc_id: r.text for r in got}

    counted = docs.withColumn("n_lines", F.lit("mine")).withColumn("n_dropped", F.lit("mine"))
    index = line_dedup.index_documents(counted)
    assert unharmed(line_dedup.drop_repeated_lines(counted, index, counts=False), 4)[1].startswith("own 1")
    assert {r.n_lines for r in line_dedup.drop_repeated_lines(counted, index).collect()} == {1, 3}
    unharmed(contamination.without_contaminated(docs, spark.createDataFrame([("i", item)], "item_id string, text string")), 3)
    assert "joe1@" not in unharmed(pseudonyms.pseudonymised(docs, "key"), 4)[1]
    quality.train_on(docs, spark.createDataFrame([(0, 1), (3, 0)], "doc_id long, quality int"))


def test_repetitive_text_has_a_short_fingerprint():
    start = time.monotonic()
    a, b = fuzzy_fingerprints.fingerprints([b"." * 1_000_000, b"." * 999_999 + b"x"])
    assert a != b and max(map(len, (a, b))) < 3 * fuzzy_fingerprints.LONGEST and time.monotonic() - start < 5


def test_trust_spreads_until_it_settles(spark):
    # A made-up closed pair of hosts: what either gets moves between them until all of it has arrived.
    both = spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "source string, target string, n long")
    seeds = spark.createDataFrame([("a", 0.0, 0.08), ("b", 0.0, 0.08)], "host string, trust double, distrust double")
    for r in links.spread_trust(both, seeds).collect():
        assert abs(r.distrust - 0.08 / (1 - links.FOLLOWED)) < 0.005
