"""Loads of one warehouse: published whole, readable as they were, removed when no longer kept."""

import pytest
from test_storage_safety import SCHEMA, line

from tillroll import jobs
from tillroll.operators.cleaning import clean_transactions
from tillroll.plans.metric_export import export_metrics
from tillroll.plans.views import METRIC_VIEWS
from tillroll.sources.loads import Warehouse


def export(spark, *invoices):
    return spark.createDataFrame([line(InvoiceNo=i) for i in invoices], SCHEMA)


def test_a_stopped_load_leaves_the_one_before(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no complete warehouse"):
        warehouse.fact()
    assert warehouse.load(export(spark, "1")) == 1
    # The customer number is made up to be beyond 32 bits: the raw table is written, the fact table isn't.
    with pytest.raises(Exception, match="OVERFLOW"):
        warehouse.load(spark.createDataFrame([line(), line(CustomerID="3000000000")], SCHEMA))
    assert warehouse.loads() == [1] and warehouse.raw().count() == warehouse.fact().count() == 1
    assert warehouse.load(export(spark, "1", "2")) == 3
    assert (warehouse.fact(1).count(), warehouse.fact().count(), warehouse.raw(3).count()) == (1, 2, 2)


def test_only_own_loads_are_removed(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).load(export(spark, "1"))
    warehouse = Warehouse(spark, str(tmp_path))
    for n in (2, 3, 4):
        warehouse.load(export(spark, *map(str, range(n))))
    assert warehouse.expire(keep=2) == [f"{tmp_path}/load=1"]
    assert warehouse.loads() == [1, 3, 4] and not (tmp_path / "load=2").exists()
    with pytest.raises(LookupError, match="load 2 is not kept"):
        warehouse.fact(2)


def test_export_from_another_session(spark, tmp_path):
    raw = spark.createDataFrame([line(), line(), line(InvoiceNo="2", StockCode="B"), line(CustomerID=None)], SCHEMA)
    Warehouse(spark, f"{tmp_path}/warehouse").load(raw)
    manifest = {r["name"]: r for r in export_metrics(spark.newSession(), f"{tmp_path}/warehouse", f"{tmp_path}/out").collect()}
    assert len(manifest) == 11 and manifest["raw_invoice_lines"]["row_count"] == 4
    assert [r["revenue"] for r in manifest.values() if r["revenue"] is not None] == [21.0] * 6
    for name, metric in METRIC_VIEWS.items():
        assert sorted(spark.read.parquet(f"{tmp_path}/out/{name}").collect()) == sorted(metric(clean_transactions(raw)).collect())


def test_the_load_job_never_leaves_half_a_warehouse(spark, tmp_path):
    def deliver(name, *lines):
        spark.createDataFrame(lines, SCHEMA).write.parquet(f"{tmp_path}/{name}/retail_lines.parquet")
        return f"{tmp_path}/{name}"

    first, second = deliver("first", line()), deliver("second", line(), line(InvoiceNo="2"))
    broken = deliver("broken", line(), line(CustomerID="3000000000"))  # made up to be beyond 32 bits
    location = f"{tmp_path}/warehouse"
    assert jobs.build_warehouse(spark, first, warehouse_dir=location).count() == 1
    assert jobs.build_warehouse(spark, second, skip_if_exists=True, warehouse_dir=location).count() == 1
    with pytest.raises(Exception, match="OVERFLOW"):
        jobs.build_warehouse(spark, broken, warehouse_dir=location)
    assert (Warehouse(spark, location).raw().count(), Warehouse(spark, location).fact().count()) == (1, 1)
    assert jobs.build_warehouse(spark, second, warehouse_dir=location).count() == 2
