from __future__ import annotations

import corpus_pipeline

from ordertide.sources.tables import read_table


def test_each_stage_does_its_work(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    docs = read_table(spark, folder, "documents")
    counts = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        kept = spark.read.parquet(f"{tmp_path}/{number}")
        assert kept.dtypes == docs.dtypes
        docs = kept
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > counts[0] / 2
    last = corpus_pipeline.run(spark, folder)
    filled = {r.doc_id for r in docs.where("text rlike '\\\\S'").select("doc_id").collect()}
    assert {r.doc_id for r in last.select("doc_id").collect()} == filled


def test_stages_take_odd_rows(spark, data_root, odd, empty):
    docs = odd.selectExpr("doc_id", "text", "lang", "source", "doc_id as n_chars")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_root}/sf0.001").count() >= 0
        assert stage(spark, docs.limit(0), f"{data_root}/sf0.001").count() == 0


def test_copies_with_repeated_and_missing_ids(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in ("a", "b", "c"))
    rows = [(1, one), (1, one), (2, one), (None, one), (3, two), (7, two), (7, three), (None, "d e f"), (None, "d e f"), (None, "g h i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    expected = [(1, one), (3, two), (7, three), (None, "d e f"), (None, "g h i")]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))
