"""Parquet tables with atomic writes.

Each write goes to a new directory and is then committed by publishing a small manifest that lists
the table's current directories. A failed job therefore leaves the previous version readable, and a
job can read the table it overwrites. Files are never deleted here; see :meth:`Table.unused_folders`.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, spark_partition_id
from pyspark.sql.types import StructType

from tarmac.functions.dates import month_start
from tarmac.runtime import collect_summary, create_empty_df
from tarmac.sources.storage import HadoopFolder, VersionLog, escape_glob

_WRITE_DIR_PREFIX = "write-"
_MONTH_PARTITION_COLUMN = "calendar_month"
_PARTS_PER_DAY = 8
_WRITES_PER_COMPACTION = 16
_SMALL_WRITE_BYTES = 256 << 20


@dataclass(frozen=True)
class Batch:
    """An idempotency key that makes a repeated write, such as one after a restart, a no-op.

    For each ``source``, a table ignores batches whose ``number`` does not exceed the last committed.
    """

    source: str
    number: int = 0


class Table:
    """A versioned Parquet table with a declared schema. Supports one writer at a time.

    If ``monthly_by`` is set, the table is partitioned by the calendar month of that date column,
    and each partition can be read and overwritten independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        monthly_by: str | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self.schema = schema
        self.monthly_by = monthly_by
        self._versions = VersionLog(spark, f"{self.path}/_versions")

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given months. Later writes do not affect it."""
        return self._scan(self.folders(months))

    def folders(self, months: Collection[date] | None = None) -> list[str]:
        """Return the current version's plain Parquet directories, for external tools to read."""
        folders = self._current()[1]["folders"]
        if months is not None:
            folders = filter(self._holds_one_of(months), folders)
        return [f"{self.path}/{folder}" for folder in folders]

    def has(self, batch_id: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same source, has been committed."""
        return _is_batch_committed(batch_id, self._current()[1])

    def batches(self) -> list[Batch]:
        """Return the ID of the latest committed batch for each source."""
        return [
            Batch(source, entry["number"])
            for source, entry in self._current()[1]["batches"].items()
        ]

    def rows_of(self, batch_id: Batch) -> DataFrame:
        """Read the rows written by the latest committed batch from ``batch_id.source``."""
        folder = self._current()[1]["batches"][batch_id.source]["folder"]
        return self._scan([f"{self.path}/{folder}"])

    def append(self, rows: DataFrame, batch_id: Batch | None = None) -> DataFrame:
        """Append rows, matching columns by name, and read back only the appended rows."""
        return self._scan(self._write(rows, batch_id, supersedes=lambda folder: False))

    def replace(
        self,
        rows: DataFrame,
        batch_id: Batch | None = None,
        covers: Collection[Batch] = (),
        tally: Observation | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, which already include the batches in ``covers``.

        If given, ``tally`` observes the write's ``row_count``, which avoids a separate table scan.
        """
        self._write(
            rows, batch_id, supersedes=lambda folder: True, covers=covers, tally=tally
        )

    def replace_months(
        self,
        months: Collection[date],
        rows: DataFrame,
        batch_id: Batch | None = None,
        covers: Collection[Batch] = (),
    ) -> None:
        """Atomically drop the partitions for ``months`` and add ``rows``, which may be of any month.

        The same commit marks the batches in ``covers`` as committed.
        """
        self._write(
            rows, batch_id, supersedes=self._holds_one_of(months), covers=covers
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: Batch | None = None,
    ) -> None:
        """Upsert by rewriting the affected month partitions as ``merge_fn(existing + updates)``."""
        months = get_distinct_months(updates_df, self.monthly_by)
        self.replace_months(
            months, merge_fn(self.read(months).unionByName(updates_df)), batch_id
        )

    def compact(self) -> None:
        """Compact the most recent consecutive small writes into one, once there are enough.

        Calling this after each append keeps the directory count proportional to data volume rather
        than to the number of appends. Large writes and each source's latest batch are skipped.
        """

        def is_small_write(write_dir: str) -> bool:
            return (
                HadoopFolder(self.spark, f"{self.path}/{write_dir}").size()
                < _SMALL_WRITE_BYTES
            )

        manifest = self._current()[1]
        latest_batch_dirs = {entry["folder"] for entry in manifest["batches"].values()}
        newest_first = dict.fromkeys(map(_get_write_dir, reversed(manifest["folders"])))
        small_dirs = set(
            takewhile(
                is_small_write, (d for d in newest_first if d not in latest_batch_dirs)
            )
        )
        if len(small_dirs) >= _WRITES_PER_COMPACTION:
            to_compact = [
                folder
                for folder in manifest["folders"]
                if _get_write_dir(folder) in small_dirs
            ]
            df = self._scan([f"{self.path}/{folder}" for folder in to_compact])
            self._write(
                df, None, supersedes=lambda folder: _get_write_dir(folder) in small_dirs
            )

    def clear(self) -> None:
        """Truncate the table and reset its record of committed batches."""
        version, manifest = self._current()
        self._publish(version + 1, manifest | {"folders": [], "batches": {}})

    def expose(self, database: str) -> None:
        """Register a catalog view in ``database`` for SQL clients, named after the table directory.

        The database name is saved in the manifest, so later writes from any job refresh the view.
        """
        version, manifest = self._current()
        self._publish(version + 1, manifest | {"database": database})

    def unused_folders(self) -> list[str]:
        """List the directories of superseded or failed writes, for a retention job to delete.

        In-progress writes are also listed, so call this only while the table's writer is idle.
        """
        manifest = self._current()[1]
        active_dirs = set(map(_get_write_dir, manifest["folders"]))
        write_dirs = [
            n
            for n in HadoopFolder(self.spark, self.path).names()
            if n.startswith(_WRITE_DIR_PREFIX)
        ]
        return [f"{self.path}/{name}" for name in write_dirs if name not in active_dirs]

    def _write(
        self,
        rows: DataFrame,
        batch_id: Batch | None,
        supersedes: Callable[[str], bool],
        covers: Collection[Batch] = (),
        tally: Observation | None = None,
    ) -> list[str]:
        """Commit ``rows`` in place of the superseded directories and return the new paths."""
        version, manifest = self._current()
        if _is_batch_committed(batch_id, manifest):
            self._move_view(manifest)
            return []
        write_dir = f"{_WRITE_DIR_PREFIX}{version + 1}-{uuid.uuid4().hex[:12]}"
        retained_folders = [
            folder for folder in manifest["folders"] if not supersedes(folder)
        ]
        new_folders = self._write_parquet(
            conform_to_schema(rows, self.schema), write_dir, tally
        )
        for included_id in filter(None, [*covers, batch_id]):
            manifest["batches"][included_id.source] = {
                "number": included_id.number,
                "folder": write_dir,
            }
        self._publish(
            version + 1, manifest | {"folders": retained_folders + new_folders}
        )
        return [f"{self.path}/{folder}" for folder in new_folders]

    def _publish(self, version: int, manifest: dict) -> None:
        self._versions.publish(version, manifest | {"schema": self.schema.jsonValue()})
        self._move_view(manifest)

    def _move_view(self, manifest: dict) -> None:
        if "database" not in manifest:
            return
        column_types = {
            _quote_identifier(field.name): field.dataType.simpleString()
            for field in self.schema
        }
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in column_types.items()
        )
        query = f"SELECT {null_columns} WHERE false"
        if manifest["folders"]:
            path_glob = f"{escape_glob(self.path)}/{{{','.join(manifest['folders'])}}}"
            query = f"SELECT {', '.join(column_types)} FROM parquet.{_quote_identifier(path_glob)}"
        database = _quote_identifier(manifest["database"])
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{_quote_identifier(self.name)} AS {query}"
        )

    def _write_parquet(
        self, rows: DataFrame, write_dir: str, tally: Observation | None
    ) -> list[str]:
        output_path = f"{self.path}/{write_dir}"
        if self.monthly_by is None:
            _observe_row_count(rows, tally).write.parquet(output_path)
            return [write_dir]
        # Rebalance so that each day lands in few files. Salting by input partition ID spreads a
        # skewed day however well its rows compress, and oversized partitions are split further.
        # The writer sorts by month anyway; adding the day lets date filters skip row groups.
        (
            rows.withColumn(_MONTH_PARTITION_COLUMN, month_start(self.monthly_by))
            .withColumn("_part", spark_partition_id() % _PARTS_PER_DAY)
            .hint("rebalance", self.monthly_by, "_part")
            .drop("_part")
            .transform(_observe_row_count, tally)
            .sortWithinPartitions(_MONTH_PARTITION_COLUMN, self.monthly_by)
            .write.partitionBy(_MONTH_PARTITION_COLUMN)
            .parquet(output_path)
        )
        names = HadoopFolder(self.spark, output_path).names()
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(_MONTH_PARTITION_COLUMN)
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _holds_one_of(self, months: Collection[date]) -> Callable[[str], bool]:
        if self.monthly_by is None:
            raise ValueError(f"{self.path} is not kept by month")
        partition_dirs = {
            f"{_MONTH_PARTITION_COLUMN}={month.replace(day=1).isoformat()}"
            for month in months
        }
        return lambda folder: folder.rpartition("/")[2] in partition_dirs

    def _current(self) -> tuple[int, dict]:
        version, manifest = self._versions.current()
        return version, manifest or {"folders": [], "batches": {}}


def publish(rows: DataFrame, path: str, database: str | None = None) -> Table:
    """Overwrite the table at ``path`` with ``rows``, using their schema as the table schema.

    If ``database`` is given, also create or refresh a view there, named after the table directory.
    This gives BI tools and other SQL clients a stable name to query.
    """
    table = Table(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    if database:
        table.expose(database)
    return table


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the table at ``path``, using its last committed schema."""
    _, manifest = VersionLog(spark, f"{path}/_versions").current()
    if manifest is None:
        raise FileNotFoundError(f"No table at {path}")
    return Table(spark, path, StructType.fromJson(manifest["schema"])).read()


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to ``schema`` by name, dropping extra ones and filling missing ones with null."""
    if rows.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return rows
    columns = dict.fromkeys(schema.names, lit(None)) | {
        name: col(name) for name in rows.columns
    }
    return rows.select([columns[f.name].cast(f.dataType).alias(f.name) for f in schema])


def get_distinct_months(rows: DataFrame, date_column: str) -> list[date]:
    """Return the first day of each distinct calendar month in ``date_column``, sorted."""
    months_df = rows.select(month_start(date_column)).dropna().distinct()
    return sorted(
        row.month_start for row in collect_summary(months_df, "calendar months")
    )


def _observe_row_count(rows: DataFrame, tally: Observation | None) -> DataFrame:
    """Observe the row count. Apply after the last shuffle, or a retried stage would double count."""
    return rows if tally is None else rows.observe(tally, count("*").alias("row_count"))


def _get_write_dir(folder: str) -> str:
    return folder.partition("/")[0]


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _is_batch_committed(batch_id: Batch | None, manifest: dict) -> bool:
    last_committed = manifest["batches"].get(batch_id.source) if batch_id else None
    return last_committed is not None and last_committed["number"] >= batch_id.number
