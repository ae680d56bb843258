"""The operators of this subpackage over a folder of tables, with production settings.

Each function takes a session and the folder that holds `documents`, `labels`,
`benchmark` and `pages` and returns a row per document, piece or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.contamination import find_benchmark_passages, is_contaminated
from tillroll.llm.exact_copies import exact_copy_groups
from tillroll.llm.html_text import extract_main_text
from tillroll.llm.importance import draw_like_target
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality_rules import judge_quality
from tillroll.llm.site_lines import drop_boilerplate_lines
from tillroll.llm.text_quality import fit_quality, score_quality
from tillroll.llm.token_alignment import align_tokens, with_link_support
from tillroll.llm.toxicity import fit_toxicity, score_toxicity
from tillroll.llm.web_archive import read_records, write_archives
from tillroll.sources.tables import read_table

ACCEPTED = 0.7


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_fold(folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo `folds`."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token pieces packed into sequences of 4096."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file(), sequence_tokens=4096, end_id=2)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learned from two of three folds of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), id_fold(3) == 1
    labels = read_table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return _judged(score_toxicity(docs, fit_toxicity(docs, labels)), held_out, "terms")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from three of four folds of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), id_fold(4) == 2
    labels = read_table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    return _judged(score_quality(docs, fit_quality(docs, labels)), held_out)


def _judged(scores: DataFrame, held_out: Column, *more: str) -> DataFrame:
    predicted = (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted, *more)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by pairs of words and 80 % similarity."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=2, percent=80)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back."""
    index = write_archives(read_table(spark, folder, "pages"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that more than 1 % of its source's documents hold."""
    return drop_boilerplate_lines(read_table(spark, folder, "documents"), site="source", max_share=0.01)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text every document holds, and from which items."""
    found = find_benchmark_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window_words=13
    )
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), is_contaminated(percent=5).alias("contaminated"), "passages",
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and the rule-based verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents"), site="source")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    drawn = draw_like_target(docs, benchmark, percent=10, run_words=1, buckets=10_000, min_words=20, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their pairs are."""
    aligned = align_tokens(
        read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return with_link_support(aligned.withColumn("groups_sha256", digest).drop("groups"))


def document_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, the largest doc_id staying."""
    return exact_copy_groups(read_table(spark, folder, "documents"), keep="largest")
