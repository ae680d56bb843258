"""Disk and memory that jobs take while they run."""

from pathlib import Path

from test_storage_safety import SCHEMA, line

from tillroll.jobs import stored_retail_fact
from tillroll.operators import quality
from tillroll.operators.cleaning import clean_transactions


def shuffle_files(spark) -> set:
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for folder in disk.localDirs() for f in Path(str(folder)).rglob("shuffle_*.data")}


def test_lines_of_one_run_are_stored_without_a_shuffle(spark, tmp_path):
    spark.createDataFrame([line(), line(InvoiceNo="2")], SCHEMA).write.parquet(f"{tmp_path}/retail_lines.parquet")
    before = shuffle_files(spark)
    stored = stored_retail_fact(spark, str(tmp_path))
    assert not shuffle_files(spark) - before
    assert stored.count() == 2


def test_tasks_that_count_repeated_lines_grow_in_number_not_in_size(spark):
    lines = clean_transactions(spark.createDataFrame([line(Description=None)] * 3 + [line(InvoiceNo="2")], SCHEMA))
    repeated = quality.duplicate_lines(lines, 3 * quality.LINES_PER_TASK)
    assert repeated.rdd.getNumPartitions() == 4
    assert [(r.invoice_no, r.copies) for r in repeated.collect()] == [("1", 3)]
