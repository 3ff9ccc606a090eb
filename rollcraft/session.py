"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions; the
# session time zone is fixed so dates never shift between machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    b = SparkSession.builder.master(master).config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_by_value(module) -> None:
    """Pickle a module's functions by value, so Python workers need not import the package.

    Used for modules whose functions run inside Arrow UDFs; on a cluster the
    package can equally be shipped with `--py-files`.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from `spark.checkpoint.dir`.  Only a local-mode session without
    that setting gets a fresh temporary folder of its own; on a cluster the
    setting is required, since a machine-local folder is not shared.
    """
    d = spark.conf.get(CHECKPOINT_CONF, None)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="rollcraft-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, d)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one run's files."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Write `df` once to the checkpoint folder and read it from there.

    Used where a costly intermediate feeds several branches of a plan: each
    branch reads the written rows instead of recomputing them, and the lineage
    is cut, so a lost executor does not trigger recomputation from the source.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write `df` once as Parquet under the checkpoint folder and read it from there.

    Like `materialize`, for wide rows: they take a small part of a checkpoint's room, and
    each branch reads only the columns it uses.  It gives the planner the table's real size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
