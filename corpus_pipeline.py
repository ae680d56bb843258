"""Turns a folder of raw documents into packed training sequences.

The stages run in order, each on what the one before kept. Every result is
written as Parquet in the shared folder and read again, so a run survives lost
executors and each stage starts from a table of known size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.contamination import drop_contaminated
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.queries import tokenizer_file
from tillroll.llm.site_lines import drop_boilerplate_lines
from tillroll.llm.tables import stored
from tillroll.llm.toxicity import drop_toxic, fit_toxicity
from tillroll.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text a classifier, fitted on all `labels`, doesn't call toxic."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return drop_toxic(docs, fit_toxicity(docs, labels))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that are frequent in their source."""
    return drop_boilerplate_lines(docs, site="source").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, 80 % similarity."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than 5 % is `benchmark` text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents, packed into sequences of 4096."""
    return pack_documents(docs, tokenizer_file(), sequence_tokens=4096)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", without_copies),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
