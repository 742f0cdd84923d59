import zlib

from pyspark.sql import functions as F

from keyfold.llm import quality
from keyfold.llm.documents import read_documents
from tests.llm.rows import SCHEMA, crowded, documents, odd_documents, prose


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = read_documents(spark, folder), quality.read_labels(spark, folder)
    ensemble = quality.fit_rules(docs, labels)
    assert 1 <= len(ensemble.weights) <= 120
    rows = quality.score_quality(docs, ensemble).join(labels, "doc_id").filter("held_out").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    good, bad = [r for r in rows if r.quality == 1], [r for r in rows if r.quality == 0]
    assert sum(r.predicted for r in good) >= 0.97 * len(good)
    assert sum(not r.predicted for r in bad) >= 0.8 * len(bad)


def test_held_out_rows_are_one_in_five_by_checksum(spark):
    rows = spark.range(200).withColumnRenamed("id", "doc_id").select("doc_id", quality.held_out().alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)


def test_held_out_labels_change_nothing(spark):
    docs = documents(spark, [(i, prose(i) if i % 3 else "x ### " * 40) for i in range(200)])
    labels = labelled(spark, [(i, int(i % 3 > 0), 0) for i in range(200)])
    turned = labels.withColumn("quality", F.when(quality.held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    assert quality.fit_rules(docs, labels) == quality.fit_rules(docs, turned)


def test_rules_are_the_paths_of_the_trees():
    printed = """RandomForestClassificationModel: uid=x, numTrees=1, numClasses=2, numFeatures=3
  Tree 0 (weight 1.0):
    If (feature 1 <= 0.5)
     If (feature 1 <= 0.25)
      Predict: 0.0
     Else (feature 1 > 0.25)
      Predict: 1.0
    Else (feature 1 > 0.5)
     Predict: 1.0
"""
    assert quality.tree_rules(printed) == [
        frozenset({(1, "<=", 0.5)}), frozenset({(1, "<=", 0.25)}),
        frozenset({(1, "<=", 0.5), (1, ">", 0.25)}), frozenset({(1, ">", 0.5)}),
    ]


def test_odd_rows_and_few_labels(spark):
    docs = odd_documents(spark)
    for rows, low, high in (([], 0.5, 0.5), ([(i, 1, None) for i in range(9)], 0.5, 1.0), ([(i, None, 0) for i in range(9)], 0.5, 0.5)):
        found = quality.score_quality(crowded(docs), quality.fit_rules(docs, labelled(spark, rows))).collect()
        assert len(found) == docs.count()
        assert all(low <= r.score <= high for r in found)
    good = quality.keep_good(docs, quality.RuleEnsemble(1.0, ()))
    assert good.columns == docs.columns and good.count() == docs.count()


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality.score_quality(docs, quality.fit_rules(docs, labelled(spark, []))).count() == 0
