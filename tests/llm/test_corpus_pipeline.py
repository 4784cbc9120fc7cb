"""Each stage over what the stage before kept."""

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_take_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, rows = docs.dtypes, docs.count()
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, small_dir).cache()
        assert kept.dtypes == columns, name
        left = kept.count()
        assert rows * 0.6 < left <= rows, name
        if name == "repeated lines":
            assert kept.where("n_chars <> length(text)").count() == 0
            assert kept.selectExpr("sum(n_chars)").first()[0] < docs.selectExpr("sum(n_chars)").first()[0]
        docs, rows = kept, left
    packed = run(spark, small_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
