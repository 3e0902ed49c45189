import corpus_pipeline


def test_stages_take_effect(spark, prose, tmp_path):
    line = "This made-up footer line stands in very many of the documents."
    rows = [(k, prose(k, 80) + "\n" + line) for k in range(40)]
    rows += [(50, prose(0, 80) + "\n" + line), (51, prose(99, 30) + " " + prose(500, 30)), (52, None), (None, prose(98, 50))]
    docs = [(i, t, "en", "s", 0, "x") for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, id string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(500, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path)).cache()
        assert after.columns == docs.columns
        seen.append({r.doc_id: r for r in after.collect()})
        docs = after
    good, lines, near, clean = seen
    assert set(good) == {i for i, _ in rows} - {52}
    assert [i for i, r in lines.items() if line in r.text] == [50] and all(r.n_chars == len(r.text) for r in lines.values())
    assert set(lines) - set(near) == {50} and set(near) - set(clean) == {51}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(clean)
