"""Feature scaling and encoding, with statistics fitted on the training data only.

A feature vector starts with the seven standardized numeric features, followed by one-hot slots for
the airline, origin and destination. The vocabulary is kept as a DataFrame and joined to the
flights, so it scales with the data.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    from_json,
    isnull,
    lit,
    nanvl,
    raise_error,
    size,
    stddev_pop,
    struct,
    substring,
    when,
)

from tarmac.joins import look_up
from tarmac.ml.frame import CODE_FEATURES, NUMERIC_FEATURES
from tarmac.operators.ordering import (
    BUCKET_COL,
    compute_exact_medians,
    with_running_totals,
)
from tarmac.runtime import materialize, create_local_df, union_by_name
from tarmac.schemas import INT, LONG, STRING, make_struct
from tarmac.sources.storage import HadoopFolder

FEATURES_COL = "features"

# Categories with fewer training rows than this share their feature's "infrequent" slot.
MIN_CATEGORY_ROWS = 50
RARE_SLOT = "infrequent"

_VOCABULARY_SCHEMA = make_struct(
    feature=STRING,
    category=STRING,
    training_rows=LONG,
    status=STRING,
    slot_index=INT,
    slot_name=STRING,
)


class EncodingLayout(Enum):
    """How airline and airport codes are encoded in a classifier's feature vector.

    ``ONE_HOT`` gives each slot its own position. ``PAIRED`` packs two one-hot slots of a feature
    into one position as -1 and +1. The slots are mutually exclusive, so the position's two
    thresholds give a tree exactly the one-hot splits with half as many positions. ``CATEGORICAL``
    uses one position per feature.
    """

    ONE_HOT = auto()
    PAIRED = auto()
    CATEGORICAL = auto()


def impute_medians(
    train: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls with the exact training medians, and count the fills in ``imputed_count``.

    Columns with no non-null training values keep their nulls.
    """
    medians = compute_exact_medians(train, columns)
    imputed_cols = {
        name: coalesce(name, lit(median)) for name, median in medians.items()
    }
    imputed_count = sum((isnull(name).cast("int") for name in medians), lit(0))
    return df.withColumn("imputed_count", imputed_count).withColumns(imputed_cols)


class ScalerStats(NamedTuple):
    """A numeric feature's mean and standard deviation; both are ``None`` without training rows."""

    mean: float | None
    deviation: float | None


def fit_scaler_stats(train: DataFrame) -> dict[str, ScalerStats]:
    """Compute each numeric feature's mean and population standard deviation (1 if constant)."""
    return parse_scaler_stats(train.agg(scaler_stats_aggregate()).first()[0])


def scaler_stats_aggregate() -> Column:
    """Return all scaler statistics as one struct, so other aggregates can share the same pass."""

    def feature_stats(name: str) -> Column:
        is_constant = F.min(name) == F.max(name)
        mean = when(is_constant, F.min(name)).otherwise(avg(name))
        return struct(mean, when(is_constant, 1.0).otherwise(stddev_pop(name))).alias(
            name
        )

    return struct(*map(feature_stats, NUMERIC_FEATURES))


def parse_scaler_stats(stats_row: Row) -> dict[str, ScalerStats]:
    """Convert the result of :func:`scaler_stats_aggregate` to a dict keyed by feature."""
    return {name: ScalerStats(*stats_row[name]) for name in NUMERIC_FEATURES}


def standardize_features(scales: dict[str, ScalerStats]) -> list[Column]:
    """Return a z-score column named ``z_<feature>`` for each feature in ``scales``."""
    return [
        ((col(name) - lit(mean).cast("double")) / lit(stddev)).alias(f"z_{name}")
        for name, (mean, stddev) in scales.items()
    ]


def encode_categories(
    df: DataFrame, is_training: Column, min_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Return every airline and airport code in ``df`` with its status and one-hot slot.

    Each ``frequent`` category has its own slot, a feature's ``rare`` categories share one slot
    after those, and categories ``unseen`` in training have no slot.
    """
    categories_df = df.select(is_training.alias("is_training"), *CODE_FEATURES)
    counts_df = materialize(
        categories_df.unpivot("is_training", list(CODE_FEATURES), "feature", "category")
        .groupBy("feature", "category")
        .agg(count_if("is_training").alias("training_rows"))
    )
    is_frequent = col("training_rows") >= min_rows
    is_seen = col("training_rows") > 0
    slot_key = struct(
        array_position(lit(list(CODE_FEATURES)), col("feature")).alias("position"),
        (~is_frequent).alias("is_shared"),
        when(is_frequent, col("category")).otherwise(RARE_SLOT).alias("label"),
    )
    category_slots_df = counts_df.withColumn("slot", when(is_seen, slot_key))
    return category_slots_df.join(
        _assign_slot_indices(category_slots_df), "slot", "left"
    ).select(
        "feature",
        "category",
        "training_rows",
        when(~is_seen, "unseen")
        .when(is_frequent, "frequent")
        .otherwise("rare")
        .alias("status"),
        "slot_index",
        concat("feature", lit("="), "slot.label").alias("slot_name"),
    )


def _assign_slot_indices(category_slots_df: DataFrame) -> DataFrame:
    """Assign each distinct slot a vector index, starting after the numeric features."""
    slots_df = (
        category_slots_df.select("slot", lit(1).alias("slots")).dropna().distinct()
    )
    prefix_bucket = col("slot").withField("label", substring("slot.label", 1, 2))
    ranked_df = with_running_totals(
        slots_df.withColumn(BUCKET_COL, prefix_bucket), [], "slot", ["slots"]
    )
    index = col("running_slots") + (len(NUMERIC_FEATURES) - 1)
    return ranked_df.select("slot", index.cast("int").alias("slot_index"))


@dataclass(frozen=True)
class Preparation:
    """Scaler statistics and vocabulary fitted on training data, used to encode any flights."""

    scales: dict[str, ScalerStats]
    vocabulary: DataFrame
    code_counts: dict[str, int]
    slot_counts: dict[str, int]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        min_rows: int = MIN_CATEGORY_ROWS,
        scales: dict[str, ScalerStats] | None = None,
    ) -> "Preparation":
        """Fit the vocabulary and, unless ``scales`` is provided, the scaler statistics."""
        vocabulary_df = materialize(encode_categories(train, lit(True), min_rows))
        sizes_df = vocabulary_df.groupBy("feature").agg(
            count("*"), F.max("slot_index") - F.min("slot_index") + 1
        )
        code_counts = dict.fromkeys(CODE_FEATURES, 0)
        slot_counts = dict.fromkeys(CODE_FEATURES, 0)
        for feature, code_count, slot_count in sizes_df.collect():
            code_counts[feature], slot_counts[feature] = code_count, slot_count
        return cls(
            scales or fit_scaler_stats(train), vocabulary_df, code_counts, slot_counts
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        statistics = json.loads(HadoopFolder(spark, path).read_text("statistics.json"))
        scales = {
            name: ScalerStats(**stats) for name, stats in statistics["scales"].items()
        }
        vocabulary_df = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
            f"{path}/vocabulary"
        )
        return cls(
            scales, vocabulary_df, statistics["code_counts"], statistics["slot_counts"]
        )

    def save(self, path: str) -> None:
        """Write the vocabulary and statistics to a new directory."""
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        statistics = {
            "scales": {name: stats._asdict() for name, stats in self.scales.items()},
            "code_counts": self.code_counts,
            "slot_counts": self.slot_counts,
        }
        folder = HadoopFolder(self.vocabulary.sparkSession, path)
        folder.create_text("statistics.json", json.dumps(statistics, indent=2))

    @property
    def vector_size(self) -> int:
        return len(self.scales) + sum(self.slot_counts.values())

    @property
    def has_training_rows(self) -> bool:
        return any(self.code_counts.values())

    def slots(self, layout: EncodingLayout = EncodingLayout.ONE_HOT) -> DataFrame:
        """Return one row per slot; one-hot slots also have ``feature`` and ``training_rows``."""
        is_one_hot = layout is not EncodingLayout.CATEGORICAL
        names = list(self.scales) if is_one_hot else [*self.scales, *self.slot_counts]
        spark = self.vocabulary.sparkSession
        schema = make_struct(slot_index=INT, slot_name=STRING)
        base_slots_df = create_local_df(spark, enumerate(names), schema)
        if not is_one_hot:
            return base_slots_df
        grouped_by_slot = self.vocabulary.groupBy("slot_index", "slot_name", "feature")
        return union_by_name(
            [
                base_slots_df,
                grouped_by_slot.agg(F.sum("training_rows").alias("training_rows")),
            ]
        )

    def slot_pairs(self) -> list[tuple[int, int]]:
        """Return the slots encoded by the low and high values of each paired vector position."""
        pairs = [(slot, slot) for slot in range(len(self.scales))]
        for slots in self._slot_ranges().values():
            low_slots = range(slots.start, slots.start + 2 * count_slot_pairs(slots), 2)
            pairs += [(low, low + 1) for low in low_slots]
        return pairs

    def inputs(self) -> list[Column]:
        """Return the standardized numeric columns, then each categorical feature's index."""
        category_indices = [
            _category_index(feature, slots)
            for feature, slots in self._slot_ranges().items()
        ]
        return [*standardize_features(self.scales), *category_indices]

    def select(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Select columns of ``df`` and expressions built from :meth:`inputs`."""
        return self._with_code_slots(df).select(*columns)

    def dot(self, weights: Sequence[float]) -> Column:
        """Return the dot product of the one-hot vector and ``weights``, for :meth:`select`."""
        weights = list(map(float, weights))
        terms = [
            z_score * weight
            for z_score, weight in zip(standardize_features(self.scales), weights)
        ]
        for feature, slots in self._slot_ranges().items():
            weights_json = json.dumps([*weights[slots.start : slots.stop], 0.0])
            terms.append(
                from_json(lit(weights_json), "array<double>")[
                    _category_index(feature, slots)
                ]
            )
        invalid_feature_error = raise_error(
            "Cannot score a flight with a null or NaN feature"
        )
        return coalesce(nanvl(sum(terms), lit(None)), invalid_feature_error)

    def split_test(
        self, layout: EncodingLayout, position: int, threshold: float
    ) -> tuple[int, np.ufunc, float]:
        """Convert a split on a one-hot or paired vector to a comparison on one of :meth:`inputs`."""
        if position < len(self.scales):
            return position, np.greater, threshold
        offset = position - len(self.scales)
        is_paired = layout is EncodingLayout.PAIRED
        for input_index, slots in enumerate(
            self._slot_ranges().values(), len(self.scales)
        ):
            width = count_slot_pairs(slots) if is_paired else len(slots)
            if offset >= width:
                offset -= width
            elif threshold < 0:
                return input_index, np.not_equal, 2 * offset
            else:
                return input_index, np.equal, 2 * offset + 1 if is_paired else offset
        raise IndexError(f"The vector has no position {position}")

    def with_slot_lists(self, df: DataFrame) -> DataFrame:
        """Add the sparse vector as columns: ``vector_size``, ``slot_indices``, ``slot_values``."""
        category_slots = array_compact(array(*map(_slot_column, CODE_FEATURES)))
        ones = array_repeat(lit(1.0), size(category_slots))
        return self._with_code_slots(df).select(
            *df.columns,
            lit(self.vector_size).alias("vector_size"),
            concat(lit(list(range(len(self.scales)))), category_slots).alias(
                "slot_indices"
            ),
            concat(array(*standardize_features(self.scales)), ones).alias(
                "slot_values"
            ),
        )

    def with_vector(
        self, df: DataFrame, layout: EncodingLayout = EncodingLayout.ONE_HOT
    ) -> DataFrame:
        """Add the MLlib vector column ``features``."""
        encode = {
            EncodingLayout.ONE_HOT: self._as_one_hot,
            EncodingLayout.PAIRED: self._as_pairs,
            EncodingLayout.CATEGORICAL: self._as_levels,
        }[layout]
        encoded_df = encode(
            self._with_code_slots(df).select("*", *standardize_features(self.scales))
        )
        input_cols = [
            *(f"z_{name}" for name in self.scales),
            *map(_encoded_column, self.slot_counts),
        ]
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol=FEATURES_COL
        ).transform(encoded_df)
        if layout is not EncodingLayout.CATEGORICAL:
            # Trees treat slots without metadata as continuous: same splits, faster MLlib code path.
            num_attrs = assembled_df.schema[FEATURES_COL].metadata["ml_attr"][
                "num_attrs"
            ]
            assembled_df = assembled_df.withMetadata(
                FEATURES_COL, {"ml_attr": {"num_attrs": num_attrs}}
            )
        return assembled_df.select(*df.columns, FEATURES_COL)

    def _as_levels(self, df: DataFrame) -> DataFrame:
        index_cols = [
            _with_nominal_metadata(
                _category_index(feature, slots),
                _encoded_column(feature),
                len(slots) + 1,
            )
            for feature, slots in self._slot_ranges().items()
        ]
        return df.select("*", *index_cols)

    def _as_one_hot(self, df: DataFrame) -> DataFrame:
        """One-hot encode categories. The last level is dropped, so unseen ones are all zeros."""
        rename_map = {
            _encoded_column(feature): f"_{feature}_level"
            for feature in self.slot_counts
        }
        df = self._as_levels(df).withColumnsRenamed(rename_map)
        encoder = OneHotEncoder(
            inputCols=list(rename_map.values()), outputCols=list(rename_map)
        )
        return encoder.fit(df).transform(df)

    def _as_pairs(self, df: DataFrame) -> DataFrame:
        """Encode categories in the paired layout.

        The level for unseen categories never occurs in training, so every split treats it as zero.
        """
        for feature, slots in self._slot_ranges().items():
            category_index = _category_index(feature, slots)
            factor_cols = [f"_{feature}_pair", f"_{feature}_sign"]
            pair_index = _with_nominal_metadata(
                floor(category_index / 2), factor_cols[0], count_slot_pairs(slots)
            )
            factors_df = df.select(
                "*", pair_index, (category_index % 2 * 2 - 1).alias(factor_cols[1])
            )
            interaction = Interaction(
                inputCols=factor_cols, outputCol=_encoded_column(feature)
            )
            df = interaction.transform(factors_df)
        return df

    def _slot_ranges(self) -> dict[str, range]:
        ranges, start = {}, len(self.scales)
        for feature, slot_count in self.slot_counts.items():
            ranges[feature] = range(start, start + slot_count)
            start += slot_count
        return ranges

    def _with_code_slots(self, df: DataFrame) -> DataFrame:
        for feature, code_count in self.code_counts.items():
            lookup_df = self.vocabulary.filter(col("feature") == feature).select(
                col("category").alias(feature),
                col("slot_index").alias(_slot_column(feature)),
            )
            df = look_up(df, lookup_df, [feature], code_count)
        return df


def _slot_column(feature: str) -> str:
    return f"_{feature}_slot"


def _encoded_column(feature: str) -> str:
    return f"_{feature}_encoded"


def _category_index(feature: str, slots: range) -> Column:
    """Return a category's index within its feature's slots, or ``len(slots)`` if unseen."""
    return coalesce(col(_slot_column(feature)) - slots.start, lit(len(slots)))


def _with_nominal_metadata(column: Column, name: str, num_levels: int) -> Column:
    """Alias a column with nominal metadata, which saves MLlib a pass to count its levels."""
    return column.alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": num_levels}}
    )


def count_slot_pairs(slots: range) -> int:
    """Return the number of pairs needed to hold the slots and the unseen level.

    The minimum is 2, because MLlib would treat a column with a single level as numeric.
    """
    return max(len(slots) // 2 + 1, 2)
