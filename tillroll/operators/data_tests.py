"""Tests of the fact table's content, with the rows that fail kept for a closer look."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sqlparts import WITH_FACT
from tillroll.schema import FACT_COLUMNS

# Tests that look at one line, with the condition under which it fails.
LINE_TESTS = {
    "description_present": "description IS NULL",
    "country_present": "country IS NULL",
    "quantity_positive": "quantity IS NULL OR quantity <= 0",
}
# Tests that allow each value of the first column one value of the second.
SINGLE_VALUE_TESTS = {
    "invoice_one_month": ("invoice_no", "invoice_month"),
    "invoice_one_customer": ("invoice_no", "customer_id"),
    "code_one_description": ("stock_code", "description"),
    "customer_one_country": ("customer_id", "country"),
}
TEST_NAMES = (*LINE_TESTS, "line_unique", *SINGLE_VALUE_TESTS)


def _differs(column: str) -> Column:
    """True for a group with two or more distinct values, null being one of them."""
    some_null = F.count(column) < F.count(F.lit(1))
    return F.coalesce((F.min(column) != F.max(column)) | (some_null & (F.count(column) > 0)), F.lit(False))


def failing_rows(fct: DataFrame) -> DataFrame:
    """What breaks each test: (test_name, failures, fact columns).

    A failing line has all its columns and, when it is repeated, the number of
    its extra copies as `failures`. A failing invoice, stock code or customer has
    only that column.
    """
    broken = F.filter(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in LINE_TESTS.items()]),
                      lambda name: name.isNotNull())
    lines = fct.select(F.explode(broken).alias("test_name"), F.lit(1).cast("long").alias("failures"), *FACT_COLUMNS)
    repeated = (fct.groupBy(*FACT_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("failures")).filter("failures > 0")
                .withColumn("test_name", F.lit("line_unique")))
    parts = [lines, repeated]
    for key in dict.fromkeys(key for key, _ in SINGLE_VALUE_TESTS.values()):
        tests = {name: column for name, (k, column) in SINGLE_VALUE_TESTS.items() if k == key}
        groups = fct.groupBy(key).agg(*[_differs(column).alias(name) for name, column in tests.items()])
        names = F.array(*[F.when(F.col(name), F.lit(name)) for name in tests])
        parts.append(groups.select(key, F.explode(names).alias("test_name"), F.lit(1).cast("long").alias("failures"))
                     .filter("test_name IS NOT NULL"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def run_data_tests(fct: DataFrame, output_dir: str) -> DataFrame:
    """Store what fails under `output_dir`, one folder per test, and return a row per test."""
    spark = fct.sparkSession
    failing = failing_rows(fct)
    failing.write.mode("overwrite").partitionBy("test_name").parquet(output_dir)
    found = (spark.read.schema(failing.schema).parquet(output_dir)
             .groupBy("test_name").agg(F.sum("failures").alias("failures")))
    names = spark.createDataFrame([(name,) for name in TEST_NAMES], "test_name string")
    failures = F.coalesce("failures", F.lit(0))
    return names.join(found, "test_name", "left").select(
        "test_name", failures.alias("failures"), (failures == 0).alias("passed"))


DATA_TESTS_SQL = f"""{WITH_FACT}, counted AS (
    SELECT 'description_present' AS test_name, count(*) FILTER (WHERE description IS NULL) AS failures FROM fct
    UNION ALL SELECT 'country_present', count(*) FILTER (WHERE country IS NULL) FROM fct
    UNION ALL SELECT 'quantity_positive', count(*) FILTER (WHERE quantity <= 0) FROM fct
    UNION ALL SELECT 'line_unique', (SELECT count(*) FROM fct) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fct))
    UNION ALL SELECT 'invoice_one_month', count(*) FROM (
        SELECT invoice_no FROM (SELECT DISTINCT invoice_no, invoice_month FROM fct) GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'invoice_one_customer', count(*) FROM (
        SELECT invoice_no FROM (SELECT DISTINCT invoice_no, customer_id FROM fct) GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'code_one_description', count(*) FROM (
        SELECT stock_code FROM (SELECT DISTINCT stock_code, description FROM fct) GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'customer_one_country', count(*) FROM (
        SELECT customer_id FROM (SELECT DISTINCT customer_id, country FROM fct) GROUP BY 1 HAVING count(*) > 1))
SELECT test_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM counted
"""
