"""The pipeline's stages pass texts to Python in batches of bounded size."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(0, 60, 1, 1).select(
        F.col("id").alias("doc_id"), F.expr("repeat(concat('word', id, ' '), 50000)").alias("text"))
    corpus_pipeline.drop_copies(spark, docs, "")
    sizes = docs.mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"]) for batch in batches), "size long")
    total, largest = sizes.agg(F.sum("size"), F.max("size")).first()
    assert total > 18_000_000
    assert largest < 6_000_000
