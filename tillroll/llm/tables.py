"""Reading inputs and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import tillroll
from pyspark.sql import DataFrame

from tillroll.session import run_dir, ship_functions


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet in a new folder under the shared folder and read it back.

    Later steps then start from files every executor can reach: a lost executor
    costs only its running tasks, and expensive work is done once.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_library() -> None:
    """Send the library's task functions to executors by value; only the driver needs it installed."""
    ship_functions(tillroll)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with as many underscores as it takes to differ from all columns of `df`."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
