"""Report requests over several countries: exact results, and disk use that does not follow the number of requests."""

import datetime as dt
from pathlib import Path

import pytest

from tillroll.plans.requests import kpi_snapshot_per_request, top_products_per_request
from tillroll.session import shared_dir

FACT = "invoice_no string, stock_code string, description string, line_revenue double, customer_id int, country string, invoice_month date"
REQUESTS = "request_id long, start_date date, end_date date, countries array<string>, top_n int, retention_mode string"
JANUARY, MARCH = dt.date(2023, 1, 31), dt.date(2023, 3, 31)


def requests(spark, countries, top_n=2):
    return spark.createDataFrame([(i, JANUARY, MARCH, names, top_n, None) for i, names in enumerate(countries)], REQUESTS)


def written(spark) -> int:
    """Bytes of stored rows and shuffles on this machine."""
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [Path(str(folder)) for folder in disk.localDirs()] + [Path(shared_dir(spark).removeprefix("file:"))]
    return sum(f.stat().st_size for folder in folders for f in folder.rglob("*") if f.is_file())


def test_products_customers_and_invoices_of_several_countries(spark):
    # Product b leads in neither country, but in both together. Customer 1 and invoice i buy in both.
    lines = [("i", "a", None, 10.0, 1, "X", JANUARY), ("i", "b", None, 9.0, 1, "Y", MARCH), ("j", "b", None, 8.0, 2, "X", MARCH),
             ("k", "c", "C", 11.0, 3, "Y", JANUARY), ("l", "c", "C", 1.0, 4, None, JANUARY)]
    asked = requests(spark, [["X", "Y"], ["X"], None, ["nowhere"]])
    fact = spark.createDataFrame(lines, FACT)
    top = {(r.request_id, r.position): (r.stock_code, r.total_revenue) for r in top_products_per_request(asked, fact).collect()}
    assert top == {(0, 1): ("b", 17.0), (0, 2): ("c", 11.0), (1, 1): ("a", 10.0), (1, 2): ("b", 8.0), (2, 1): ("b", 17.0), (2, 2): ("c", 12.0)}
    kpis = {r.request_id: (r.aov, r.median_clv) for r in kpi_snapshot_per_request(asked, fact).collect()}
    assert kpis == {0: (38 / 3, 11.0), 1: (9.0, 9.0), 2: (39 / 4, 9.5), 3: (None, None)}


@pytest.mark.parametrize("report", [top_products_per_request, kpi_snapshot_per_request])
def test_disk_use_does_not_follow_the_number_of_requests(spark, tmp_path, report):
    spark.range(20_000).selectExpr(
        "CAST(id AS STRING) AS invoice_no", "CAST(id AS STRING) AS stock_code", "'' AS description", "1.0 + id AS line_revenue",
        "CAST(id AS INT) AS customer_id", "'X' AS country", "DATE'2023-01-31' AS invoice_month").write.parquet(str(tmp_path / "fact"))
    fact = spark.read.parquet(str(tmp_path / "fact"))
    used = []
    for n in (1, 60):
        before = written(spark)
        report(requests(spark, [["X", f"no country {i}"] for i in range(n)]), fact).collect()
        used.append(written(spark) - before)
    assert used[1] < 3 * used[0]
