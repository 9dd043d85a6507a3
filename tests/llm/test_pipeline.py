from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_act(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    before, kept = docs.count(), docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small)
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
    left = kept.count()
    assert 0.3 * before < left < before
    packed = corpus_pipeline.run(spark, small)
    assert packed.select("doc_id").distinct().count() == left


def test_stages_leave_columns_with_names_of_their_own(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(60).withColumns(
        {"quality": F.lit("good"), "row": F.lit(7), "_row": F.lit(8), "fingerprint": F.lit("f")})
    for name, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, small)
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
        assert {tuple(r) for r in kept.select("quality", "row", "_row", "fingerprint").collect()} == {("good", 7, 8, "f")}, name
