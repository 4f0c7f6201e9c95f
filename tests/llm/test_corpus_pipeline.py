import corpus_pipeline


def test_every_stage_decides_on_what_the_last_one_kept(spark, sf001, make_docs, tmp_path):
    words = [f"w{i}" for i in range(200)]
    text = lambda a, b: " ".join(words[a:b])
    docs = make_docs([
        (1, text(0, 60)), (2, text(60, 120) + "\nA line that stands in two documents"), (3, "1234 !!"), (4, None),
        (5, text(0, 60) + " twice"), (6, "a line that stands in TWO documents\n" + text(120, 180)), (7, "before " + text(182, 196))])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, text(184, 197))], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    seen, now = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        now = stage(spark, now, str(tmp_path))
        if name != "token_ids":
            assert now.columns == docs.columns
            seen[name] = {r.doc_id: r.text for r in now.collect()}
    assert set(seen["language_id"]) == {1, 2, 5, 6, 7}
    assert seen["line_dedup"][6] == text(120, 180) and set(seen["line_dedup"]) == {1, 2, 5, 6, 7}
    assert set(seen["decontamination"]) == set(seen["near_duplicates"]) - {7} and {1, 2, 6} <= set(seen["decontamination"])
    assert {r.lang for r in now.collect()} == {"en"}
    whole = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert whole == {r.doc_id: r.n_tokens for r in now.collect()} and set(whole) == set(seen["decontamination"])


def test_empty_documents(spark, make_docs, tmp_path):
    make_docs([]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
