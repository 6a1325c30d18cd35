"""The corpus pipeline on a few made-up documents with odd columns."""

import corpus_pipeline


def test_stages_in_order(spark, scratch):
    """The credential is invented for the test."""
    words = [" ".join(f"w{(i * 37 + k) % 997}" for k in range(40)) for i in range(60)]
    rows = [(i, t, "a" if i % 3 else "b", 1, 2) for i, t in enumerate(words)]
    rows += [(100, words[0], "b", 1, 2), (101, words[1] + " more", "a", 1, 2), (102, "secret = abc123xyz and " + "rest of it " * 3, None, 1, 2), (103, None, "a", 1, 2), (None, "", "b", 1, 2)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, size int, copies int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, scratch)
        assert docs.schema.names == before.schema.names, name
    got = corpus_pipeline.run(spark, scratch).collect()
    ids = {r.doc_id for r in got}
    assert ids <= {*range(60), 102, 103, None} and {r["size"] for r in got} == {1}
    assert all("abc123xyz" not in (r.text or "") for r in got)
    assert len({(r.padded_length, r.batch, r.place) for r in got}) == len(got)


def test_one_row_of_each_group_of_copies_stays(spark, scratch):
    """Repeated rows and copies without an id are reduced like others."""
    texts = [" ".join(f"{name}{k}" for k in range(30)) for name in "abc"]
    rows = [(7, texts[0]), (7, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (9, texts[2]), (8, texts[2]), (None, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(7, texts[0]), (None, texts[1]), (8, texts[2]), (None, None)], key=repr)
