"""Shingle sets, MinHash signatures and pairwise comparison of a tile of documents within a task."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tarmac.llm import arrays
from tarmac.llm.expressions import threshold_to_fraction
from tarmac.llm.tasks import SLICE_BYTES

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, signature binary"
SCREENED_SCHEMA = "tile long, doc_id long, team long, partners array<long>"
LINKS_SCHEMA = "doc_id long, partner long"

_SIGNATURE_MARGIN_STDDEVS = 5.5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with a configurable shingle size, Jaccard threshold and banding.

    Two documents at the threshold share no band with probability
    ``(1 - threshold ** band_rows) ** bands``, which is about one in eight million by default.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        threshold_to_fraction(self.threshold)
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("shingle_words, bands and band_rows must be positive")

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words, word_ids, offsets = arrays.split_on_whitespace(pc.ascii_lower(texts))
        word_hashes = arrays.hash_strings(words)[word_ids]
        words_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(word_ids))
        shingles = word_hashes.copy()
        for step in range(1, self.shingle_words):
            shingles = (shingles ^ (shingles >> np.uint64(29))) * _HASH_MULTIPLIER
            shingles[:-step] += word_hashes[step:] * (words_left[:-step] > step)
        return [
            _distinct(
                shingles[start:end][: max(1, end - start - self.shingle_words + 1)]
            )
            for start, end in pairwise(offsets.tolist())
        ]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit shingle set fingerprint and MinHash signature."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        keys = np.concatenate(sets) >> np.uint64(32)
        starts = arrays.lengths_to_offsets(sizes)[:-1][sizes > 0]

        # Multiply-add-shift is a universal hash family over 32-bit keys.
        coefficients = np.random.default_rng(self.seed).integers(
            0, 2**64, (self.n_hashes, 2), np.uint64
        )
        minima = np.empty((self.n_hashes, len(starts)), np.uint64)
        hashed = np.empty_like(keys)
        for row, (multiplier, addend) in zip(minima, coefficients, strict=True):
            np.add(np.multiply(keys, multiplier, out=hashed), addend, out=hashed)
            np.minimum.reduceat(hashed, starts, out=row)
        signatures = np.ascontiguousarray((minima >> np.uint64(32)).T, "<u4").ravel()

        fingerprints = pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary())
        signature_offsets = arrays.lengths_to_offsets((sizes > 0) * 4 * self.n_hashes)
        return pa.StructArray.from_arrays(
            [
                sizes,
                fingerprints,
                arrays.build_binary_array(signatures.view(np.uint8), signature_offsets),
            ],
            ["n_shingles", "fingerprint", "signature"],
        )

    def screen(self, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Filter the candidate pairs in each tile by comparing signatures.

        Each probe (``is_host``) is compared with the candidates that have a higher group id
        (``team``). Yields a row for each document whose full shingle set is needed, with each
        probe's remaining candidates in ``partners``. A tile for a specific band skips pairs that
        share an earlier band, so each pair is handled only in the first band it shares.
        """
        tile, doc_id, group_id, is_probe, band, size = (
            tiles[name].to_numpy(zero_copy_only=False)
            for name in ("tile", "doc_id", "team", "is_host", "band", "n_shingles")
        )
        signature = (
            arrays.flatten_strings(tiles["signature"])[0]
            .view("<u4")
            .reshape(-1, self.n_hashes)
        )
        selected_idx, partners = [], []
        for start, end in pairwise(arrays.find_run_offsets(tile).tolist()):
            candidates = start + np.flatnonzero(~is_probe[start:end])
            matched_candidates = set()
            for probe in start + np.flatnonzero(is_probe[start:end]):
                matches = candidates[group_id[candidates] > group_id[probe]]
                sizes = size[matches], size[probe]
                matches = matches[self._similar(np.minimum(*sizes), np.maximum(*sizes))]
                matches = matches[
                    self._alike(signature[matches] == signature[probe], band[probe])
                ]
                if len(matches):
                    selected_idx.append(probe)
                    partners.append(doc_id[matches].tolist())
                    matched_candidates.update(matches.tolist())
            selected_idx.extend(matched_candidates)
            partners.extend([[]] * len(matched_candidates))
        selected = tiles.select(["tile", "doc_id", "team"]).take(
            pa.array(selected_idx, pa.int64())
        )
        yield selected.append_column(
            "partners", pa.array(partners, pa.list_(pa.int64()))
        )

    def confirm(self, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Verify screened pairs by exact Jaccard, yielding a spanning forest of each tile's groups."""
        doc_id, group_id, partners = (
            tiles[n].to_pylist() for n in ("doc_id", "team", "partners")
        )
        offsets = arrays.find_run_offsets(tiles["tile"].to_numpy())
        tile_bytes = np.diff(
            arrays.lengths_to_offsets(arrays.get_byte_sizes(tiles["text"]))[offsets]
        )
        links = []
        for start_tile, end_tile in arrays.get_slice_bounds(tile_bytes, SLICE_BYTES):
            sets = iter(
                self.shingle_sets(
                    tiles["text"][offsets[start_tile] : offsets[end_tile]]
                )
            )
            for start, end in pairwise(offsets[start_tile : end_tile + 1].tolist()):
                rows = [
                    (doc_id[i], group_id[i], partners[i], next(sets))
                    for i in range(start, end)
                ]
                links.extend(self._spanning_links(rows))
        endpoints = np.array(links, np.int64).reshape(-1, 2)
        yield pa.record_batch({"doc_id": endpoints[:, 0], "partner": endpoints[:, 1]})

    def _spanning_links(self, rows: list[tuple]) -> list[tuple[int, int]]:
        rows_by_id = defaultdict(list)
        for doc_id, group_id, _, shingles in rows:
            rows_by_id[doc_id].append((doc_id, group_id, shingles))
        union_find, links = _UnionFind(), []
        for doc_id, group_id, partners, probe_shingles in rows:
            root = union_find.find(group_id)
            candidates = [
                row
                for p in partners
                for row in rows_by_id[p]
                if union_find.find(row[1]) != root
            ]
            if not candidates:
                continue
            sizes = np.array([len(shingles) for _, _, shingles in candidates])
            candidate_shingles = np.concatenate(
                [shingles for _, _, shingles in candidates]
            )
            is_shared = (
                probe_shingles.take(
                    np.searchsorted(probe_shingles, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            overlap = np.add.reduceat(
                is_shared, arrays.lengths_to_offsets(sizes)[:-1], dtype=np.int64
            )
            for index in np.flatnonzero(
                self._similar(overlap, sizes + len(probe_shingles) - overlap)
            ):
                candidate_id, candidate_group_id, _ = candidates[index]
                if union_find.join(group_id, candidate_group_id):
                    links.append((doc_id, candidate_id))
        return links

    def _alike(self, hash_matches: np.ndarray, band: int) -> np.ndarray:
        earlier_bands = hash_matches.reshape(-1, self.bands, self.band_rows)[:, :band]
        mask = np.count_nonzero(hash_matches, axis=1) >= self._least_agreements
        mask[mask] = ~earlier_bands[mask].all(axis=2).any(axis=1)
        return mask

    def _similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return self._share.denominator * intersection >= self._share.numerator * union

    @cached_property
    def _share(self):
        return threshold_to_fraction(self.threshold)

    @cached_property
    def _least_agreements(self) -> float:
        """Minimum number of matching hashes, set low enough to make false negatives negligible."""
        stddev = math.sqrt(self.n_hashes * self.threshold * (1 - self.threshold))
        return self.n_hashes * self.threshold - _SIGNATURE_MARGIN_STDDEVS * stddev


class _UnionFind:
    """Disjoint sets over the small number of group ids in one tile."""

    def __init__(self):
        self._parents = {}

    def find(self, node: int) -> int:
        root = node
        while root in self._parents:
            root = self._parents[root]
        if root != node:
            self._parents[node] = root
        return root

    def join(self, left: int, right: int) -> bool:
        """Merge the sets containing two nodes, and return whether they were disjoint."""
        left, right = self.find(left), self.find(right)
        if left != right:
            self._parents[right] = left
        return left != right


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
