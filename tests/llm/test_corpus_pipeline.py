"""The corpus pipeline on a small folder of tables, made up for the test."""

import corpus_pipeline


def test_stages_take_effect(spark, scratch_dir):
    clean = "the quick brown fox jumps over the lazy dog near the old stone bridge at dawn"
    leak = "which of these seven rivers has its source in the highest of the named mountain ranges"
    rows = [(1, clean), (2, clean), (3, f"well then {leak} yes"), (4, "write to jo@example.com today"), (5, None), (6, "")]
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], kind).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(4, 0)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert sorted(found) == [1, 4, 5, 6]
    assert found[1].text == clean and "jo@example.com" not in found[4].text
    assert all(r.lossless and r.n_tokens == len(r.token_ids) for r in found.values())
