"""Utilities that isolate the library's dependence on the Spark session configuration."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_COLLECTED_ROWS = 200_000

_conf_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _conf_lock:
        folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_CONF} to a folder all executors share"
                )
            folder = tempfile.mkdtemp(prefix="tarmac-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss.

    The upstream shuffle files are not needed afterwards, so shuffle cleanup is enabled to remove
    them immediately instead of waiting for garbage collection.
    """
    spark = rows.sparkSession
    get_shared_folder(spark)
    with _conf_lock:
        previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            df_with_cleanup = rows.select("*")
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return df_with_cleanup.checkpoint()


def materialize_as_parquet(
    rows: DataFrame, purpose: str, *partition_by: str
) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so readers can prune columns and partitions."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if higher."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def compute_num_partitions(rows: DataFrame, rows_per_task: int) -> int:
    """Return :func:`get_shuffle_partitions`, or more if tasks would exceed ``rows_per_task``."""
    return max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(rows.count() / rows_per_task),
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan if it has fewer partitions than cores. Use before costly per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def collect_summary(summary: DataFrame, description: str) -> list[Row]:
    """Collect a small aggregate to the driver, raising if it exceeds ``MAX_COLLECTED_ROWS``."""
    rows = summary.repartition(1).take(MAX_COLLECTED_ROWS + 1)
    if len(rows) > MAX_COLLECTED_ROWS:
        raise ValueError(f"Expected at most {MAX_COLLECTED_ROWS:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from driver-side values, with a size known to the optimizer."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_at_once: int = 6,
) -> list[Result]:
    """Run one independent Spark action per item concurrently, so short stages share the cluster."""
    with ThreadPoolExecutor(max_at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
