"""MLlib's candidate tree splits for paired feature vectors, mapped to the ten flight features.

MLlib derives its candidate splits from a row sample that depends only on the seed and row position.
A small tree fitted to a single feature of the same rows therefore gets the same candidates for that
feature and, when fully grown, uses all of them.
"""

import re
from collections import ChainMap
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, lit, when

from tarmac.ml.frame import is_delayed
from tarmac.ml.preparation import Preparation, count_slot_pairs
from tarmac.runtime import collect_summary, run_concurrently

_MAX_TREE_DEPTH = 30
_MIN_SAMPLE_ROWS = 10_000
# A slot expected at least this often in MLlib's row sample is assumed to be a split candidate.
_MIN_EXPECTED_SAMPLE_COUNT = 30


class Bins:
    """Globally indexed bins, one per numeric feature interval and one per categorical level.

    Each bin also represents a split, which separates the flights in the bins from its ``start``
    through itself from all others. ``position`` and ``threshold`` express that split in terms of
    the paired feature vector.
    """

    def __init__(
        self,
        edges: list[list[float]],
        slot_counts: Iterable[int],
        slot_thresholds: Mapping[int, float],
    ):
        """Build bins from each numeric feature's ``edges`` and each candidate slot's threshold."""
        self._edges, bin_specs = [
            np.array(feature_edges) for feature_edges in edges
        ], []
        for feature_idx, thresholds in enumerate(edges):
            start = len(bin_specs)
            bin_specs += [
                (feature_idx, start, False, feature_idx, edge, True)
                for edge in thresholds
            ]
            bin_specs.append((feature_idx, start, False, feature_idx, 0.0, False))

        position = slot_offset = len(edges)
        for feature_idx, n_slots in enumerate(slot_counts, len(edges)):
            for level in range(n_slots + 1):
                pair_idx, is_high = divmod(level, 2)
                split = position + pair_idx, slot_thresholds.get(
                    slot_offset + level, 0.0
                )
                is_candidate = (
                    level < n_slots and slot_offset + level in slot_thresholds
                )
                bin_specs.append(
                    (feature_idx, len(bin_specs), bool(is_high), *split, is_candidate)
                )
            position = position + count_slot_pairs(range(n_slots))
            slot_offset = slot_offset + n_slots

        columns = [np.array(column) for column in zip(*bin_specs)]
        self.input, self.start, self.range_goes_right = columns[:3]
        self.position, self.threshold, self.is_candidate = columns[3:]
        self._firsts = np.unique(self.input, return_index=True)[1]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        preparation: Preparation,
        settings: GBTClassifier,
        class_weights: Sequence[float],
    ) -> "Bins":
        """Fit bins to materialized rows with the preparation's input columns, then the label."""
        n_numeric = len(preparation.scales)
        weight = when(is_delayed(), class_weights[1]).otherwise(class_weights[0])
        categorical_slots_df = (
            preparation.slots().dropna().select("slot_index", "training_rows")
        )
        rows_per_slot = dict(collect_summary(categorical_slots_df, "slots"))
        slot_offsets = list(
            accumulate(preparation.slot_counts.values(), initial=n_numeric)
        )
        find_thresholds = partial(_find_split_thresholds, rows, weight, settings)

        def find_candidate_splits(feature_idx: int) -> list[float] | dict[int, float]:
            feature_col = col(rows.columns[feature_idx])
            if feature_idx < n_numeric:
                return find_thresholds(feature_col)
            slots = range(
                slot_offsets[feature_idx - n_numeric],
                slot_offsets[feature_idx - n_numeric + 1],
            )
            level_counts = [rows_per_slot[slot] for slot in slots]
            level_thresholds = _find_split_levels(
                feature_col, level_counts, settings.getMaxBins(), find_thresholds
            )
            return {
                slots[level]: threshold for level, threshold in level_thresholds.items()
            }

        splits = run_concurrently(
            rows.sparkSession, find_candidate_splits, range(len(rows.columns) - 1)
        )
        return cls(
            splits[:n_numeric],
            preparation.slot_counts.values(),
            ChainMap(*splits[n_numeric:]),
        )

    def finder(self) -> Callable[[list[np.ndarray]], np.ndarray]:
        """Return a function that maps a batch of flights to bin indices, one row per feature."""
        edges = self._edges
        bin_offsets = self._firsts
        dtype = np.min_scalar_type(len(self.input))

        def assign_bins(features: list[np.ndarray]) -> np.ndarray:
            local_bins = [
                *map(np.searchsorted, edges, features),
                *features[len(edges) :],
            ]
            return (np.array(local_bins) + bin_offsets[:, None]).astype(dtype)

        return assign_bins

    def range_sums(self, sums: np.ndarray) -> np.ndarray:
        """Convert each row of per-bin sums into sums over each split's bin range."""
        sums = sums.copy()
        for start, end in zip(self._firsts, self._firsts[1 : len(self._edges) + 1]):
            sums[:, start:end] = sums[:, start:end].cumsum(axis=1)
        return sums


def _find_split_levels(
    level_col: Column,
    level_counts: list[int],
    max_bins: int,
    find_thresholds: Callable[[Column], list[float]],
) -> dict[int, float]:
    """Return the threshold of each categorical level that MLlib would consider splitting on.

    ``level_counts`` holds the row count of each level. A rare level may be missing from MLlib's row
    sample. So may the zero value between a pair of levels that covers most rows.
    """
    min_count = (
        _MIN_EXPECTED_SAMPLE_COUNT
        * sum(level_counts)
        / max(max_bins**2, _MIN_SAMPLE_ROWS)
    )
    rare_levels = [
        level for level, count in enumerate(level_counts) if count < min_count
    ]
    sampled_levels = [
        level for level, count in enumerate(level_counts) if count >= min_count
    ]
    for start in range(0, len(rare_levels), max_bins - 1):
        level_batch = rare_levels[start : start + max_bins - 1]
        position = 0
        for midpoint in find_thresholds(array_position(lit(level_batch), level_col)):
            position = round(2 * midpoint) - position
            sampled_levels.append(level_batch[position - 1])

    level_thresholds = {level: level % 2 - 0.5 for level in sampled_levels}
    for low in range(0, len(level_counts), 2):
        if 2 * sum(level_counts[low : low + 2]) > sum(level_counts):
            paired_col = (
                when(level_col == low, -1).when(level_col == low + 1, 1).otherwise(0)
            )
            level_thresholds = {
                level: t
                for level, t in level_thresholds.items()
                if level not in (low, low + 1)
            }
            level_thresholds |= {
                low + (threshold >= 0): threshold
                for threshold in find_thresholds(paired_col)
            }
    return level_thresholds


def _find_split_thresholds(
    rows: DataFrame, weight: Column, settings: GBTClassifier, value: Column
) -> list[float]:
    """Return MLlib's candidate split thresholds for ``value``, in ascending order."""
    value = value.cast("double")
    single_feature_df = rows.select(array_to_vector(array(value)), value, weight)
    tree = DecisionTreeRegressor(
        maxDepth=_MAX_TREE_DEPTH,
        maxBins=settings.getMaxBins(),
        seed=settings.getSeed(),
        weightCol="weight",
    ).fit(single_feature_df.toDF("features", "label", "weight"))
    return sorted(map(float, re.findall(r"<= (\S+)\)", tree.toDebugString)))
