"""A warehouse that keeps its loads, so that each can be read as it was.

Every load writes its raw and fact table to a folder of its own. The fact table
is written last, and its completed write publishes both: until then, readers get
the load before, also if the job stopped halfway. A load is read by its number.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.retention import CALENDAR
from tillroll.plans.views import register_metric_views, register_stored_tables
from tillroll.plans.warehouse_job import build_warehouse
from tillroll.schema import FACT_TABLE, RAW_TABLE
from tillroll.sources.month_table import _paths
from tillroll.sources.warehouse import scan_fact


@dataclass
class Warehouse:
    """The loads stored at `location`, a folder that every executor can reach."""

    spark: SparkSession
    location: str
    _made: set[str] = field(default_factory=set)

    def _numbers(self, pattern: str) -> list[int]:
        return sorted(int(path.split("/load=")[1].split("/")[0]) for path in _paths(self.spark, f"{self.location}/load={pattern}"))

    def _folder(self, number: int) -> str:
        return f"{self.location}/load={number}"

    def loads(self) -> list[int]:
        """Numbers of the complete loads, oldest first."""
        return self._numbers(f"*/{FACT_TABLE}/_SUCCESS")

    def load(self, raw: DataFrame) -> int:
        """Store `raw` and its clean lines as the newest load; returns its number. A stopped load keeps its number."""
        number = max(self._numbers("*"), default=0) + 1
        self._made.add(self._folder(number))
        build_warehouse(raw, self._folder(number))
        return number

    def _found(self, number: int | None) -> str:
        complete = self.loads()
        if not complete:
            raise FileNotFoundError(f"no complete warehouse at {self.location}")
        if number is not None and number not in complete:
            raise LookupError(f"load {number} is not kept at {self.location}; there are {complete}")
        return self._folder(complete[-1] if number is None else number)

    def raw(self, number: int | None = None) -> DataFrame:
        """The raw lines of a load, by default of the newest."""
        return self.spark.read.parquet(f"{self._found(number)}/{RAW_TABLE}")

    def fact(self, number: int | None = None) -> DataFrame:
        """The clean lines of a load, by default of the newest."""
        return scan_fact(self.spark, f"{self._found(number)}/{FACT_TABLE}")

    def open(self, number: int | None = None, retention_mode: str | None = CALENDAR) -> None:
        """Make both tables and the nine metric views of a load available to SQL in this session."""
        folder = self._found(number)
        register_stored_tables(self.spark, f"{folder}/{RAW_TABLE}", f"{folder}/{FACT_TABLE}")
        register_metric_views(scan_fact(self.spark, f"{folder}/{FACT_TABLE}"), retention_mode)

    def expire(self, keep: int) -> list[str]:
        """Remove all but the newest `keep` complete loads, as far as this object has stored them.

        Returns the folders of other loads that are no longer needed, for whoever
        owns the warehouse to delete.
        """
        if keep < 1:
            raise ValueError("at least one load must be kept")
        old = [self._folder(number) for number in self.loads()[:-keep]]
        for folder in self._made & set(old):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        return [folder for folder in old if folder not in self._made]
