"""Write archived input back to files so that file-based jobs can reprocess it."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, floor, struct

from tarmac.joins import broadcast_if_small
from tarmac.runtime import materialize, get_shuffle_partitions

MIN_LINES_PER_PART = 10_000
MAX_ROWS_PER_FILE = 250_000
SORTED_LINES_PER_TASK = 250_000


def restore_files(
    lines: DataFrame, folder: str, lines_per_part: int | None = None
) -> None:
    """Restore files archived as ``(file_name, line_no, line_text)`` rows, appending to ``folder``.

    Each file is written in parts that repeat its header, so no single task has to write an entire
    large file. The partition count scales with the line count, which bounds each task's sort size.
    """
    num_lines = lines.count()
    shuffle_partitions = get_shuffle_partitions(lines.sparkSession)
    if lines_per_part is None:
        lines_per_part = min(
            max(num_lines // (4 * shuffle_partitions), MIN_LINES_PER_PART),
            SORTED_LINES_PER_TASK,
        )
    num_partitions = max(
        min(shuffle_partitions, num_lines // MIN_LINES_PER_PART),
        num_lines // SORTED_LINES_PER_TASK + 1,
    )
    lines_with_part = lines.withColumn("part", floor(col("line_no") / lines_per_part))
    (
        lines_with_part.unionByName(_replicate_headers(lines_with_part))
        .repartition(num_partitions, "file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .select("file_name", "part", "line_text")
        .write.mode("append")
        .partitionBy("file_name", "part")
        .text(folder)
    )


def replay_as_stream(df: DataFrame, folder: str, batches: int = 3) -> DataFrame:
    """Write ``df`` to a new directory and stream it back in about ``batches`` micro-batches.

    A Parquet row group is read by a single task, so file size is capped to parallelize each batch.
    """
    rows_per_file = min(max(1, math.ceil(df.count() / batches)), MAX_ROWS_PER_FILE)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    spark = df.sparkSession
    num_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    reader = spark.readStream.schema(df.schema)
    return reader.option(
        "maxFilesPerTrigger", max(1, math.ceil(num_files / batches))
    ).parquet(folder)


def _replicate_headers(lines_with_part: DataFrame) -> DataFrame:
    """Return a copy of each file's header line for every part after the first.

    The header is looked up by line number. A ``min`` aggregate that includes the text would force
    each task to sort its entire input split, which can contain many millions of lines.
    """
    file_window = Window.partitionBy("file_name").orderBy("part")
    later_parts = materialize(
        lines_with_part.groupBy("file_name", "part")
        .agg(F.min("line_no").alias("opening"))
        .withColumn("header_no", first("opening").over(file_window))
        .filter(~col("opening").eqNullSafe(col("header_no")))
        .select(col("file_name").alias("file"), "header_no", "part")
    )
    is_header = expr("file_name <=> file AND line_no <=> header_no")
    return (
        lines_with_part.drop("part")
        .join(broadcast_if_small(later_parts), is_header)
        .groupBy("file_name", "part")
        .agg(F.min(struct("line_no", "line_text")).alias("header"))
        .select("file_name", "part", "header.*")
    )
