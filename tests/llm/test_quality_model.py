"""The quality classifier learns from every labelled document. All texts are made up for the test."""

from pyspark.sql import functions as F

from keyflow.llm import quality_model
from keyflow.operators.tables import PLACE, numbered_rows


def test_every_labelled_document_is_compared(spark):
    for poor in (2500, 4000):  # the larger class may be either
        good, number = F.col("id") >= poor, F.col("id").cast("double")
        known = spark.range(6000).select("id", good.cast("int").alias("label"), F.array(F.when(good, number).otherwise(0), F.when(good, 0).otherwise(-number)).alias("x"))
        numbered, count = numbered_rows(known.repartition(7), "label", "id")
        assert count == 6000 and numbered.where(F.col(PLACE) != F.col("id")).isEmpty()
        pairs = quality_model.preference_pairs(numbered, poor, count).select(F.col("ahead")[0].alias("good"), F.col("ahead")[1].alias("poor"))
        assert pairs.distinct().count() == quality_model.PARTNERS * max(poor, count - poor)
        assert [{r[0] for r in pairs.select(c).distinct().collect()} for c in pairs.columns] == [set(range(poor, count)), set(range(poor))]


def test_threshold_counts_all_labels(spark):
    # shouting texts are poor; nine in ten documents are good, in whatever numbers
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, F.concat(F.lit("BUY NOW! "), F.col("id").cast("string")))
                                    .otherwise(F.concat(F.lit("a calm text about numbers "), F.col("id").cast("string"))).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    scores = quality_model.quality_scores(docs, labels).join(labels, "doc_id")
    assert scores.count() == 9000 and scores.where("predicted != quality").isEmpty()
