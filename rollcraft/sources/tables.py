"""Raw delivery tables stored as Parquet, read with their delivery order.

Spark has no row order, yet several rules keep "the first row in delivery
order".  The Parquet scan exposes each row's file and position through the
hidden `_metadata` column, so the order is captured at the scan, costs no
shuffle, and survives any later repartitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Delivery-order columns carried next to raw rows: file path, then row position.
ORDER_FILE = "_src_file"
ORDER_ROW = "_src_row"
ORDER_COLS = (ORDER_FILE, ORDER_ROW)


def delivery_order() -> Column:
    """Sortable delivery position of a row: (file, row within file)."""
    return F.struct(F.col(ORDER_FILE), F.col(ORDER_ROW))


def with_delivery_order(df: DataFrame) -> DataFrame:
    """Add the delivery-order columns to a file-based Parquet scan."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(ORDER_FILE),
        F.col("_metadata.row_index").alias(ORDER_ROW),
    )


#: Session setting: deal the rows of each raw delivery to so many partitions before the work on them.
#: Unset, a scan keeps its splits.  It helps where a delivery is one row group and so one task.
SCAN_PARTITIONS_CONF = "spark.rollcraft.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df


# Fixed code tables: small whatever the scale, never worth redistributing.
CODE_TABLES = ("code_lists", "rate_areas")


def read_raw(spark: SparkSession, path: str, columns: Sequence[str] | None = None, spread_scan: bool = True) -> DataFrame:
    """Read a raw Parquet delivery (file or folder) with its delivery order.

    `columns` projects the scan, so only those columns are read from storage.
    """
    df = spark.read.parquet(path)
    if columns is not None:
        df = df.select(*columns)
    df = with_delivery_order(df)
    return spread(df) if spread_scan else df


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def raw_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A delivered table `<tables_dir>/<name>.parquet` with delivery order."""
    return read_raw(spark, table_path(tables_dir, name), columns, spread_scan=name not in CODE_TABLES)


def data_columns(df: DataFrame) -> list[str]:
    """Columns of a frame other than the delivery-order columns."""
    return [c for c in df.columns if c not in ORDER_COLS]


def carry_order(df: DataFrame) -> list[str]:
    """The delivery-order columns present in `df`, to pass through a select."""
    return [c for c in ORDER_COLS if c in df.columns]


def with_given_order(df: DataFrame, position: str, source: str = "") -> DataFrame:
    """Attach delivery order to an in-memory frame from its own position column."""
    return df.select(*[c for c in df.columns if c != position],
                     F.lit(source).alias(ORDER_FILE), F.col(position).cast("long").alias(ORDER_ROW))
