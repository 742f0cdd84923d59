from pyspark.sql import functions as F

import corpus_pipeline
from keyfold.llm.documents import read_documents


def test_every_stage_keeps_the_columns_and_its_decisions(spark, small):
    docs = read_documents(spark, small).withColumn("meta.url", F.lit("u"))
    columns = docs.columns
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).persist()
        assert docs.columns == columns, name
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] > kept[3]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert pieces.filter("piece = 0").count() == kept[-1]
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 4096").count() == 0


def test_run_writes_each_stage(spark, tiny):
    assert corpus_pipeline.run(spark, tiny).count() > 0
