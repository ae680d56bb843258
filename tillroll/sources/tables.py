"""Reading the line sources from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RETAIL_LINES = "retail_lines"
WORKBOOK_LINES = "workbook_lines"
LINE_ARRIVALS = "line_arrivals"
REPORT_REQUESTS = "report_requests"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def table_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Where file streams find a table: the folder of its files and a pattern for their names.

    A table is one Parquet file or a folder of them.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return table_path(folder, name), "*"
    return folder, f"{name}.parquet"
