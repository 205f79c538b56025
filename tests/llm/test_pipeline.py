"""The corpus pipeline keeps whole documents, with all their columns, and every decision holds."""

import corpus_pipeline
from atelier.sources.snapshot import read_table


def test_stages_keep_columns_and_drop_what_they_reject(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    docs = read_table(spark, folder, "documents").withColumnRenamed("n_chars", "score")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert 0 < docs.count() <= before
        before = docs.count()
        if name != "tokens":
            assert docs.columns == columns
    assert docs.select("doc_id").distinct().count() == before


def test_repeated_rows_of_a_kept_document_stay_once(spark, data_dir):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (3, "quite another text"), (None, "x"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, data_dir)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4]


def test_groups_are_told_apart_by_text_not_by_id(spark, data_dir):
    rows = [(1, "a b c d e"), (1, "quite another text"), (2, "A b c d e"), (None, "no id here"), (None, "no id here"), (None, "a b c d e"), (None, "third text of all")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, data_dir)
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[1], rows[3], rows[6]}
    assert kept.count() == 4
