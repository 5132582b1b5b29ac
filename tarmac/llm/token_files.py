"""A compact binary file format for token ids, with random access for training data loaders.

Each file contains the following, all as little-endian 64-bit integers:

- the Simple-8b words encoding the concatenated token ids of its documents;
- the word offset of each block of 1,024 token ids, plus the end offset;
- the document ids, then the token offset of each document, plus the end offset;
- a footer: the counts of blocks, documents and leading documents with a null id, then ``MAGIC``.

A Parquet table, ``index``, in the same folder lists each file and its offset in the global token
stream. Each task attempt writes to unique file names and Spark commits the index, so orphan files
from failed or duplicate attempts are never read.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, spark_partition_id, struct, xxhash64

from tarmac.llm import arrays, simple8b
from tarmac.llm.simple8b import VALUES_PER_BLOCK
from tarmac.llm.tasks import SLICE_BYTES, ship_library
from tarmac.operators.ordering import BUCKET_COL, with_running_totals
from tarmac.runtime import materialize, get_shuffle_partitions

MAGIC = int.from_bytes(b"TOKS8B01", "little")
IDS_PER_FILE = 1 << 26

_IDS_PER_BATCH = 1 << 18
_PARTS_PER_BAND = 1024
_WRITE_RESULT_SCHEMA = "part int, number int, file string, n_docs long, n_ids long"

TokenizeFn = Callable[[pa.Array], pa.ListArray]


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenize: TokenizeFn,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Tokenize all documents and write their 32-bit token ids in ascending ``doc_id`` order.

    ``folder`` must be new and shared by all executors. Files roll over shortly after
    ``ids_per_file`` token ids, always at a document boundary.

    Only ``doc_id`` and ``text`` are read. All rows are written, including duplicates. Rows with the
    same ``doc_id`` are ordered by a hash of their text, and null ids sort first. A null token list
    is treated as empty. Empty input produces an empty index and no files.
    """
    ship_library(docs_df.sparkSession)
    folder = folder.rstrip("/")
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_df = (
        docs_df.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(get_shuffle_partitions(docs_df.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
    )
    write_partition = partial(_write_partition, folder, tokenize, ids_per_file)
    files_df = materialize(sorted_df.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA))
    bucketed_df = files_df.withColumns(
        {
            BUCKET_COL: floor(col("part") / _PARTS_PER_BAND),
            "place": struct("part", "number"),
        }
    )
    start = col("running_n_ids") - col("n_ids")
    index_df = with_running_totals(bucketed_df, [], "place", ["n_ids"])
    index_df.select("file", start.alias("start"), "n_docs", "n_ids").write.parquet(
        f"{folder}/index"
    )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the global token stream and ``ids``.

    With ``as_bytes``, the ids are returned as packed little-endian 32-bit integers, which Spark
    transfers faster than arrays.
    """
    ship_library(spark)
    folder = folder.rstrip("/")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with TokenFile(f"{folder}/{entry['file']}") as token_file:
                yield from token_file.documents(entry["start"], as_bytes)

    index_df = spark.read.schema("file string, start long").parquet(f"{folder}/index")
    schema = f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}"
    return index_df.repartitionByRange(
        get_shuffle_partitions(spark), "start"
    ).mapInArrow(read_partition, schema)


class TokenFile:
    """Reader for a single token file, usable with or without Spark."""

    def __init__(self, path: str):
        file_system, fs_path = _resolve_file_system(path)
        self._source = file_system.open_input_file(fs_path)
        footer_offset = self._source.size() // 8 - 4
        n_blocks, n_docs, n_null_doc_ids, magic = (
            self._numbers(footer_offset, 4).tolist() if footer_offset >= 0 else [0] * 4
        )
        if magic != MAGIC:
            self._source.close()
            raise ValueError(f"{path} is not a complete token file")
        sizes = [n_blocks + 1, n_docs, n_docs + 1]
        tables = np.split(
            self._numbers(footer_offset - sum(sizes), sum(sizes)), np.cumsum(sizes[:-1])
        )
        self._block_offsets, doc_ids, self.doc_offsets = tables
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_doc_ids)

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        start_block = start // VALUES_PER_BLOCK
        stop_block = -(-stop // VALUES_PER_BLOCK)
        start_word, stop_word = self._block_offsets[[start_block, stop_block]].tolist()
        values = simple8b.decode(
            self._numbers(start_word, stop_word - start_word).view(np.uint64)
        )
        return values[
            start
            - start_block * VALUES_PER_BLOCK : stop
            - start_block * VALUES_PER_BLOCK
        ].astype(np.int32)

    def documents(
        self, base_offset: int = 0, as_bytes: bool = False
    ) -> Iterator[pa.RecordBatch]:
        for start, stop in arrays.get_slice_bounds(
            np.diff(self.doc_offsets), _IDS_PER_BATCH
        ):
            offsets = self.doc_offsets[start : stop + 1]
            values = self.ids(offsets[0], offsets[-1])
            batch_offsets = offsets - offsets[0]
            if as_bytes:
                ids = arrays.build_binary_array(
                    values.astype("<i4").view(np.uint8), 4 * batch_offsets
                )
            else:
                ids = arrays.build_list_array(values, batch_offsets)
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[start:stop],
                    "start": offsets[:-1] + base_offset,
                    "ids": ids,
                }
            )

    def _numbers(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self._source.read_at(8 * count, 8 * offset), "<i8")


class _TokenFileWriter:
    """Streams documents to one file, buffering token ids only for the current partial block."""

    def __init__(self, folder: str, part: int, number: int):
        file_name = f"tokens-{part:05d}-{number:04d}-{uuid.uuid4().hex}.s8b"
        file_system, fs_folder = _resolve_file_system(folder)
        file_system.create_dir(fs_folder)
        self._sink = file_system.open_output_stream(f"{fs_folder}/{file_name}")
        self._entry = {
            "part": np.int32([part]),
            "number": np.int32([number]),
            "file": [file_name],
        }
        self._held = np.int32([])
        self._block_words = []
        self._doc_ids = []
        self._lengths = []
        self.n_ids = 0

    def add(self, doc_ids: pa.Array, id_lists: pa.ListArray) -> None:
        ids, offsets = arrays.flatten_lists(id_lists)
        # Copy the ids, since a slice would keep its whole batch of texts in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(offsets))
        self.n_ids += len(ids)
        ids = np.concatenate([self._held, ids])
        full_blocks, self._held = np.split(
            ids, [len(ids) - len(ids) % VALUES_PER_BLOCK]
        )
        self._pack(full_blocks)

    def finish(self) -> pa.RecordBatch:
        """Finalize and close the file, and return its index row."""
        self._pack(self._held)
        doc_ids = pa.concat_arrays(self._doc_ids)
        words_per_block = np.concatenate(self._block_words)
        self._write(arrays.lengths_to_offsets(words_per_block))
        self._write(doc_ids.fill_null(0).to_numpy())
        self._write(arrays.lengths_to_offsets(np.concatenate(self._lengths)))
        self._write(
            np.array([len(words_per_block), len(doc_ids), doc_ids.null_count, MAGIC])
        )
        self._sink.close()
        return pa.record_batch(
            self._entry | {"n_docs": [len(doc_ids)], "n_ids": [self.n_ids]}
        )

    def _pack(self, ids: np.ndarray) -> None:
        words, block_offsets = simple8b.encode(ids)
        self._write(words)
        self._block_words.append(np.diff(block_offsets))

    def _write(self, values: np.ndarray) -> None:
        self._sink.write(values.astype("<u8").tobytes())


def _write_partition(
    folder: str,
    tokenize: TokenizeFn,
    ids_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    writer, file_number = None, 0
    for docs in (
        chunk for batch in batches for chunk in _split_batch(batch, "text", SLICE_BYTES)
    ):
        tokenized = docs.append_column("ids", tokenize(docs["text"]))
        for chunk in _split_batch(
            tokenized, "ids", 4 * min(ids_per_file, _IDS_PER_BATCH)
        ):
            writer = writer or _TokenFileWriter(
                folder, chunk["part"][0].as_py(), file_number
            )
            writer.add(chunk["doc_id"], chunk["ids"])
            if writer.n_ids >= ids_per_file:
                yield writer.finish()
                writer, file_number = None, file_number + 1
    if writer:
        yield writer.finish()


def _split_batch(
    batch: pa.RecordBatch, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    bounds = arrays.get_slice_bounds(arrays.get_byte_sizes(batch[column]), target_bytes)
    return (batch[start:stop] for start, stop in bounds)


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    uri = urlparse(path)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), uri.path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
