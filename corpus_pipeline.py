"""From raw documents to token files of a training mix.

Five stages run one after another, each on all documents that the one before kept: toxic documents
go, one document of each near-duplicate class stays, documents that hold benchmark items go, the
sources are mixed to their target weights, and the mix is written as token files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import bound_batches, kept, read_table
from finlake.llm.decontamination import find_items
from finlake.llm.mixing import mixed_documents
from finlake.llm.near_dedup import drop_near_duplicates
from finlake.llm.token_files import encode_documents
from finlake.llm.toxicity import fit_toxicity, is_held_out, toxicity_column


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents whose toxic probability is below one half."""
    bound_batches(spark)
    labels = read_table(spark, tables_root, "labels").select("doc_id", "toxic").filter(~is_held_out())
    model = fit_toxicity(docs, labels)
    return docs.filter(toxicity_column(model, F.col("text"))["score"] < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """One document of each near-duplicate class, by five-word shingles and a similarity of 0.8."""
    bound_batches(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    bound_batches(spark)
    return find_items(docs, read_table(spark, tables_root, "benchmark")).filter("size(leaked_items) = 0").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Per document of the written token files: ``doc_id, start, n_tokens, ids_crc32``."""
    bound_batches(spark)
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """Run all stages on ``documents``; each stage's result is written and read back."""
    docs = read_table(spark, tables_root, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, tables_root), f"stage-{name.replace(' ', '-')}")
    return docs
