"""Session helpers: where jobs may write, and a local session for development."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from `spark.checkpoint.dir` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh temporary folder, since there
    every task runs on this machine; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="tillroll-")
        spark.conf.set(CHECKPOINT_CONF, folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def ship_functions(*modules) -> None:
    """Serialise Python functions of these packages by value when Spark sends them to executors.

    Functions run by `mapInPandas` or `applyInPandas` are normally pickled by
    reference, so every executor would need this library installed. Pickling
    them by value makes a job run wherever the driver can import the library.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and return a DataFrame reading it back."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """The same as Parquet, which takes less room; for rows that are read by column or more than once."""
    path = run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of `job`."""
    return f"{shared_dir(spark)}/tillroll/{job}-{uuid.uuid4().hex[:12]}"


# Let the JIT compile Spark's large generated methods too. By default HotSpot
# never compiles methods above 8000 bytes of bytecode, and a stage that fuses more
# steps with cleaning may exceed that. Recommended for clusters too.
JIT_OPTIONS = "-XX:-DontCompileHugeMethods"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests: UI off, adaptive execution on."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tillroll")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", JIT_OPTIONS)
        .config("spark.executor.extraJavaOptions", JIT_OPTIONS)
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark
