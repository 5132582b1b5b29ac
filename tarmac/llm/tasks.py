"""Helpers for running the library's NumPy and Arrow code in Spark tasks with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import tarmac
from tarmac.llm.arrays import get_byte_sizes, get_slice_bounds
from tarmac.runtime import new_scratch_path, get_shuffle_partitions
from tarmac.sources.storage import HadoopFolder

SLICE_BYTES = 2 << 20


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create a UDF that applies ``func`` to slices of Arrow arrays.

    Each call receives about ``slice_bytes`` of the first column, or one row if that is larger.
    """
    ship_library(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        bounds = get_slice_bounds(get_byte_sizes(columns[0]), slice_bytes)
        return pa.concat_arrays(
            [
                func(*(column[start:stop] for column in columns))
                for start, stop in bounds
            ]
        )

    return arrow_udf(apply_in_slices, return_type)


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by their non-null integer key.

    Unlike ``applyInArrow``, the overhead is per batch rather than per group, which suits many small
    groups. The caller must bound the group size.
    """
    ship_library(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(
            map(func, _align_batches_to_groups(batches, key_col))
        )

    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), key_col
    ).sortWithinPartitions(key_col)
    return partitioned_df.mapInArrow(process_partition, schema)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key_col].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending


def write_shared_file(
    spark: SparkSession, purpose: str, suffix: str, content: bytes
) -> str:
    """Write bounded-size content to a new file in the shared scratch folder and return its path."""
    path = new_scratch_path(spark, purpose) + suffix
    folder, _, file_name = path.rpartition("/")
    HadoopFolder(spark, folder).create(file_name, content)
    return path


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the Python workers, whether or not it is installed there."""
    package_dir = Path(tarmac.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, which is how spark-submit already distributes code.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source_path in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                source_path.relative_to(package_dir.parent).as_posix(),
                source_path.read_bytes(),
            )
    spark.sparkContext.addPyFile(
        write_shared_file(spark, "library", ".zip", buffer.getvalue())
    )
