"""A faster NumPy implementation of the steps in :mod:`tarmac.llm.line_join`.

Spark interprets array functions element by element, and every shuffled row adds overhead. This
module never materializes words as strings, and shuffles each bucket's postings as packed binary.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    lower,
    pmod,
    when,
)

from tarmac.joins import broadcast_if_small
from tarmac.llm import arrays
from tarmac.llm.expressions import indices
from tarmac.llm.groups import hash_bucket
from tarmac.llm.line_join import (
    EARLIER_POSITION_COLUMNS,
    POSITION_COLUMNS,
    EXTRA_PREFIX_WORDS,
    SECOND_BITMAP_WORD_THRESHOLD,
    WORDS_PER_EXTRA_MATCH,
    deduplicate_word_sets,
)
from tarmac.llm.tasks import map_groups, ship_library

POSTINGS_PER_BUCKET = 200_000

_PAIRS_PER_BATCH = 1 << 17
_BYTES_PER_BATCH = 512 << 10
_SLOTS_PER_BLOCK = 4096
_BLOCK_SCHEMA = "first long, counts binary"
_SUMMARY_SCHEMA = (
    "doc_id long, line_no int, fingerprint long, size int, rarest array<int>, bitmap long, "
    "odd_bitmap long"
)
_MATCH_SCHEMA = (
    "doc_id long, line_no int, earlier_doc_id long, earlier_line_no int, extra long"
)
_LINE_FIELDS = {
    "doc_id": "<i8",
    "line_no": "<i4",
    "size": "<i4",
    "bitmap": "<u8",
    "odd_bitmap": "<u8",
}
_WORD_FIELDS = {"token": "<i4", "rank": "<i4", "goes": "?", "is_indexed": "?"}
_POSTING_DTYPE = np.dtype(list((_LINE_FIELDS | _WORD_FIELDS).items()))


def summaries(texts: DataFrame, rare_fraction: Fraction, n_slots: int) -> DataFrame:
    """See :func:`tarmac.llm.line_join.summaries`."""
    spark = texts.sparkSession
    ship_library(spark)
    docs = texts.select(col("doc_id").cast("long"), "text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots, np.int64)
        ascii_lowered = (
            b.set_column(1, "text", pc.ascii_lower(b["text"])) for b in batches
        )
        for words in _iter_word_batches(ascii_lowered):
            np.add.at(counts, words.slots(n_slots), 1)
        yield _pack_count_blocks(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _pack_count_blocks(_sum_count_blocks(batches, n_slots))

    totals = (
        docs.mapInArrow(count_words, _BLOCK_SCHEMA)
        .repartition("first")
        .mapInArrow(merge_counts, _BLOCK_SCHEMA)
    )
    counts = _sum_count_blocks(totals.toArrow().to_batches(), n_slots)
    log_counts = np.minimum(3 * np.log2(np.maximum(counts, 1)), 127).astype(np.uint8)
    log_counts_bc = spark.sparkContext.broadcast(log_counts)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            words.summaries(log_counts_bc.value, rare_fraction)
            for words in _iter_word_batches(batches)
        )

    lines = docs.withColumn("text", lower("text")).mapInArrow(
        summarize, _SUMMARY_SCHEMA
    )
    return deduplicate_word_sets(lines, col("size")).drop("fingerprint")


def prefix_matches(lines: DataFrame, share: Fraction) -> DataFrame:
    """See :func:`tarmac.llm.line_join.prefix_matches`.

    Words are hashed into buckets. If a bucket is skewed by lines already marked for removal
    (``goes``), those lines are salted into parts, and the bucket's probes are replicated to each.
    """
    n_postings = lines.agg(F.sum(F.size("prefix"))).first()[0] or 1
    n_buckets = math.ceil(n_postings / POSTINGS_PER_BUCKET)
    skewed_buckets = (
        lines.filter("goes")
        .select(explode("prefix").alias("token"))
        .groupBy(pmod("token", lit(n_buckets)).alias("bucket"))
        .agg(ceil(F.count("*") / POSTINGS_PER_BUCKET).alias("parts"))
        .filter(col("parts") > 1)
    )
    packs = lines.mapInArrow(
        lambda batches: (_pack(batch, n_buckets) for batch in batches),
        "bucket long, goes boolean, postings binary",
    )
    n_parts = coalesce("parts", lit(1))
    salt = when(col("goes"), array(hash_bucket(col("postings"), n_parts)))
    salted = (
        packs.join(broadcast_if_small(skewed_buckets, n_buckets), "bucket", "left")
        .withColumn("part", explode(salt.otherwise(indices(n_parts))))
        .withColumn("group", col("part").cast("long") * n_buckets + col("bucket"))
    )
    return map_groups(salted, "group", partial(_match_groups, share), _MATCH_SCHEMA)


def _pack(lines: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    """Pack postings into one binary row per bucket and removal flag (``goes``)."""
    tokens, offsets = arrays.flatten_lists(lines["prefix"])
    line_idx = arrays.offsets_to_segment_ids(offsets)
    is_dropped = lines["goes"].to_numpy(zero_copy_only=False)
    pack_keys = 2 * (tokens % np.int64(n_buckets)) + is_dropped[line_idx]
    order = np.argsort(pack_keys, kind="stable")
    line_idx = line_idx[order]
    postings = np.empty(len(tokens), _POSTING_DTYPE)
    for name in _LINE_FIELDS:
        postings[name] = lines[name].fill_null(0).to_numpy()[line_idx]
    postings["token"], postings["rank"] = tokens[order], order - offsets[line_idx]
    postings["goes"] = is_dropped[line_idx]
    postings["is_indexed"] = postings["rank"] < lines["n_indexed"].to_numpy()[line_idx]

    pack_offsets = arrays.find_run_offsets(pack_keys[order])
    bucket, dropped_flag = np.divmod(pack_keys[order[pack_offsets[:-1]]], 2)
    packed = arrays.build_binary_array(
        postings.view(np.uint8), pack_offsets * _POSTING_DTYPE.itemsize
    )
    return pa.record_batch(
        {"bucket": bucket, "goes": dropped_flag == 1, "postings": packed}
    )


def _match_groups(share: Fraction, packs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(
        arrays.find_run_offsets(packs["group"].to_numpy()).tolist()
    ):
        postings = arrays.flatten_strings(packs["postings"][start:end])[0].view(
            _POSTING_DTYPE
        )
        is_first_part = packs["part"][start].as_py() == 0
        entries = postings[postings["is_indexed"] & (postings["goes"] | is_first_part)]
        for probe, entry in _generate_candidate_pairs(
            postings[~postings["goes"]], entries, share
        ):
            yield _filter_candidate_pairs(probe, entry, share)


def _generate_candidate_pairs(
    probes: np.ndarray, entries: np.ndarray, share: Fraction
) -> Iterator[tuple]:
    """Yield posting pairs that share a token and pass the length and first bitmap filters."""

    def sort_key(postings: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (postings["token"].astype(np.int64) << 32) + size

    probes = probes[np.argsort(sort_key(probes, probes["size"]))]
    keys = sort_key(probes, probes["size"])
    size = entries["size"].astype(np.int64)
    min_size = np.where(entries["goes"], size - _floor_multiply(size, 1 - share), size)
    max_size = np.minimum(_floor_multiply(size, 1 / share), 2**31)
    starts = np.searchsorted(keys, sort_key(entries, min_size))
    counts = np.searchsorted(keys, sort_key(entries, max_size), side="right") - starts
    bitmaps = probes["bitmap"].copy()
    max_distance = _floor_multiply(size, 1 / share - 1)
    for start, end in arrays.get_slice_bounds(counts, _PAIRS_PER_BATCH):
        probe_idx = arrays.concat_ranges(starts[start:end], counts[start:end])
        entry_idx = np.repeat(np.arange(start, end), counts[start:end])
        is_close = (
            np.bitwise_count(bitmaps[probe_idx] ^ entries["bitmap"][entry_idx])
            <= max_distance[entry_idx]
        )
        yield probes[probe_idx[is_close]], entries[entry_idx[is_close]]


def _filter_candidate_pairs(
    probe: np.ndarray, entry: np.ndarray, share: Fraction
) -> pa.RecordBatch:
    """Apply both bitmap filters and the positional filter, keeping each pair in one direction only."""
    total_size = probe["size"] + entry["size"]
    min_size = np.minimum(probe["size"], entry["size"])
    odd_diff = (probe["odd_bitmap"] ^ entry["odd_bitmap"]) * (
        min_size >= SECOND_BITMAP_WORD_THRESHOLD
    )
    distance = np.bitwise_count(odd_diff) + np.bitwise_count(
        probe["bitmap"] ^ entry["bitmap"] ^ odd_diff
    )
    extra_matches = _floor_multiply(min_size, share / WORDS_PER_EXTRA_MATCH)
    words_left = np.minimum(
        probe["size"] - probe["rank"], entry["size"] - entry["rank"]
    )
    min_overlap = total_size - _floor_multiply(total_size, 1 / (1 + share))

    same_doc = entry["doc_id"] == probe["doc_id"]
    is_earlier = np.where(
        same_doc, *(entry[name] < probe[name] for name in ("line_no", "doc_id"))
    )
    is_smaller = (entry["size"] < probe["size"]) & ~entry["goes"]
    mask = (total_size - distance >= 2 * min_overlap) & (
        words_left + extra_matches >= min_overlap
    )
    mask &= is_earlier | is_smaller
    later = [
        np.where(is_earlier, probe[name], entry[name])[mask]
        for name in POSITION_COLUMNS
    ]
    earlier = [
        np.where(is_earlier, entry[name], probe[name])[mask]
        for name in POSITION_COLUMNS
    ]
    return pa.record_batch(
        [*later, *earlier, extra_matches[mask]],
        [*POSITION_COLUMNS, *EARLIER_POSITION_COLUMNS, "extra"],
    )


def _floor_multiply(counts: np.ndarray, share: Fraction) -> np.ndarray:
    return counts.astype(np.int64) * share.numerator // share.denominator


def _pack_count_blocks(counts: np.ndarray) -> pa.RecordBatch:
    """Pack counts into binary blocks, which are far cheaper to shuffle than one row per slot."""
    block_starts = (
        np.unique(np.flatnonzero(counts) // _SLOTS_PER_BLOCK) * _SLOTS_PER_BLOCK
    )
    blocks = [
        counts[start : start + _SLOTS_PER_BLOCK].tobytes() for start in block_starts
    ]
    return pa.record_batch(
        {"first": block_starts, "counts": pa.array(blocks, pa.binary())}
    )


def _sum_count_blocks(batches: Iterable[pa.RecordBatch], n_slots: int) -> np.ndarray:
    counts = np.zeros(n_slots, np.int64)
    for block in (block for batch in batches for block in batch.to_pylist()):
        counts[block["first"] :][:_SLOTS_PER_BLOCK] += np.frombuffer(
            block["counts"], np.int64
        )
    return counts


def _iter_word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator["_Words"]:
    for batch in batches:
        for start, end in arrays.get_slice_bounds(
            arrays.get_byte_sizes(batch["text"]), _BYTES_PER_BATCH
        ):
            yield _Words(batch[start:end])


class _Words:
    """The words in a batch of documents as 64-bit hashes, computed without allocating strings."""

    def __init__(self, docs: pa.RecordBatch):
        data, offsets = arrays.flatten_strings(docs["text"])
        self._doc_ids = docs["doc_id"]
        self._doc_starts = offsets[:-1] + np.arange(len(docs))
        self._data = data = np.append(
            np.insert(data, offsets[1:], 10), np.full(8, 32, np.uint8)
        )
        in_word = (data != 32) & (data - np.uint8(9) > 4)
        self._starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        )
        self._hashes = _hash_spans(data, self._starts, ends - self._starts)

    def slots(self, count: int) -> np.ndarray:
        return (self._hashes >> np.uint64(8)).view(np.int64) & (count - 1)

    def summaries(
        self, log_counts: np.ndarray, rare_fraction: Fraction
    ) -> pa.RecordBatch:
        line_ends = np.flatnonzero(self._data == 10)
        line_idx = arrays.offsets_to_segment_ids(
            np.append(0, np.searchsorted(self._starts, line_ends))
        )
        # Two sorts order the words by line, then frequency, then hash, making duplicates adjacent.
        hash_order = np.argsort(self._hashes)
        keys = (line_idx << 7 | log_counts[self.slots(len(log_counts))])[
            hash_order
        ] * len(line_idx)
        hashes = self._hashes[
            hash_order[np.sort(keys + np.arange(len(line_idx))) % max(len(line_idx), 1)]
        ]
        is_first = np.ones(len(line_idx), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (line_idx[1:] != line_idx[:-1])
        hashes = hashes[is_first].view(np.int64)
        line_idx = line_idx[is_first]

        offsets = arrays.find_run_offsets(line_idx)
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        bits = 1 << (hashes & 63)
        first_lines = np.searchsorted(line_ends, self._doc_starts)
        doc_idx = np.searchsorted(first_lines, line_idx[starts], side="right") - 1
        n_rare = np.minimum(
            np.ceil(sizes * float(rare_fraction)).astype(int) + EXTRA_PREFIX_WORDS,
            sizes,
        )
        rarest = (hashes[arrays.concat_ranges(starts, n_rare)] >> 32).astype(np.int32)
        odd_bitmaps = np.bitwise_xor.reduceat(bits * (hashes & 64 != 0), starts)
        return pa.record_batch(
            {
                "doc_id": self._doc_ids.take(doc_idx),
                "line_no": (line_idx[starts] - first_lines[doc_idx]).astype(np.int32),
                "fingerprint": np.add.reduceat(hashes, starts),
                "size": sizes.astype(np.int32),
                "rarest": arrays.build_list_array(
                    rarest, arrays.lengths_to_offsets(n_rare)
                ),
                "bitmap": np.bitwise_xor.reduceat(bits, starts),
                "odd_bitmap": pa.array(
                    odd_bitmaps, mask=sizes < SECOND_BITMAP_WORD_THRESHOLD
                ),
            }
        )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span from its first and last 8 bytes; the few spans over 16 bytes get a full hash."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    excess_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    hashes = lengths.view(np.uint64)
    for positions in (starts, starts + np.maximum(lengths - 8, 0)):
        hashes = arrays.mix_bits(hashes) ^ (windows[positions] << excess_bits)
    long_idx = np.flatnonzero(lengths > 16)
    long_bytes = data[arrays.concat_ranges(starts[long_idx], lengths[long_idx])]
    hashes[long_idx] = arrays.hash_strings(
        arrays.build_binary_array(
            long_bytes, arrays.lengths_to_offsets(lengths[long_idx])
        )
    )
    return arrays.mix_bits(hashes)
