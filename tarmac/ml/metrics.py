"""Exact classifier metrics and curves, computed for any number of models at once.

Metrics are computed from scored flights (rows with a ``probability`` and the label
``is_arrival_delayed``), grouped by the columns in ``by``. Delayed is the positive class, and a
flight is predicted positive when its probability is at or above the threshold. Scores are not
binned: ties are aggregated before the shuffle, and the cumulative counts behind the curves are
partitioned by score range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    inline,
    lit,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tarmac.functions.ratios import ratio_or_zero
from tarmac.ml.frame import DELAYED, LABEL, ON_TIME, PROBABILITY, is_delayed
from tarmac.operators.ordering import with_running_totals, with_range_buckets
from tarmac.sources.metric_reports import DEFAULT_THRESHOLD

BY_MODEL = ("model_name",)
CONFUSION_COUNTS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)
RATE_METRICS = ("accuracy", "precision", "recall", "f1")
CURVE_METRICS = ("prevalence", "roc_auc", "pr_auc")

# Minimum recall that a tuned threshold must reach.
MIN_RECALL = 0.40
# Avoids division by zero in F1 when precision and recall are both 0.
F1_SMOOTHING = 1e-9


def get_labeled_scores(scores_df: DataFrame) -> DataFrame:
    """Return the labeled rows of a score log or prediction table, as scored flights."""
    return scores_df.filter(col("actual_is_delayed").isNotNull()).withColumnsRenamed(
        {"actual_is_delayed": LABEL, "predicted_delay_probability": PROBABILITY}
    )


def count_labels_by_score(
    scored_df: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Count the ``delayed`` and ``on_time`` flights at each distinct ``score``."""
    return scored_df.groupBy(*by, col(PROBABILITY).alias("score")).agg(
        count_if(is_delayed()).alias("delayed"),
        count_if(~is_delayed()).alias("on_time"),
    )


class ScoreCurve:
    """Confusion counts at every distinct score, from which all other metrics are derived.

    The constructor scans the scored flights once; methods reuse the materialized score counts.
    """

    def __init__(self, scored_df: DataFrame, by: Sequence[str] = BY_MODEL):
        self._by = tuple(by)
        counts_df = with_range_buckets(count_labels_by_score(scored_df, by), "score")
        cumulative_df = with_running_totals(
            counts_df, by, "score", ["delayed", "on_time"], descending=True
        )
        self._points = cumulative_df.withColumnsRenamed(
            {
                "score": "threshold",
                "running_delayed": "true_positives",
                "running_on_time": "false_positives",
            }
        )

    def threshold_sweep(self) -> DataFrame:
        """Return precision, recall and F1 at every distinct score, for groups with both classes."""
        return self._points.filter(_has_both_classes()).select(
            *self._by, *_threshold_sweep_columns()
        )

    def pr_curve(self) -> DataFrame:
        """Return the threshold sweep plus its endpoint: null threshold, precision 1, recall 0."""
        return self._with_extra_point(
            _threshold_sweep_columns(), (None, 1.0, 0.0, None)
        )

    def roc_curve(self) -> DataFrame:
        """Return true and false positive counts and rates per distinct score, plus the origin."""
        point_cols = [
            col("threshold"),
            col("true_positives"),
            col("false_positives"),
            _recall().alias("tpr"),
            try_divide("false_positives", "total_on_time").alias("fpr"),
        ]
        return self._with_extra_point(point_cols, (None, 0, 0, 0.0, 0.0))

    def areas(self) -> DataFrame:
        """Return trapezoidal ROC AUC and PR AUC, with prevalence as the PR AUC baseline."""
        return self._totals().select(*self._by, "scored_flights", *CURVE_METRICS)

    def best_thresholds(self, min_recall: float = MIN_RECALL) -> DataFrame:
        """Return the sweep point with the highest F1 among those that reach ``min_recall``.

        Ties go to the lowest threshold. If no point reaches ``min_recall``, all are considered.
        """
        best_df = self._totals(
            _counts_at_best_threshold(min_recall).alias("cut")
        ).filter(_has_both_classes())
        return best_df.select("*", "cut.*").select(
            *self._by, *_threshold_sweep_columns()
        )

    def metrics_at(self, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
        """Return confusion counts, accuracy, precision, recall, F1 and ROC AUC at a threshold."""
        return self.metrics_by_cut({"fixed": threshold}).drop("cut")

    def tuned_metrics(self, min_recall: float = MIN_RECALL) -> DataFrame:
        """Return :meth:`metrics_at` each group's best threshold, for groups with both classes."""
        tuned_df = self.metrics_by_cut({"tuned": None}, min_recall)
        return tuned_df.filter(col("roc_auc").isNotNull()).drop("cut")

    def metrics_by_cut(
        self, thresholds: dict[str, float | None], min_recall: float = MIN_RECALL
    ) -> DataFrame:
        """Return the metrics at several named thresholds, one row per group and ``cut``.

        ``None`` selects the group's best threshold, or the default if the group lacks a class.
        """

        def counts_at(threshold: float | None) -> Column:
            if threshold is None:
                return coalesce(
                    _counts_at_best_threshold(min_recall),
                    _counts_at_threshold(DEFAULT_THRESHOLD),
                )
            return _counts_at_threshold(threshold)

        count_structs = [
            counts_at(t).withField("cut", lit(name)) for name, t in thresholds.items()
        ]
        counts_df = self._totals(array(*count_structs).alias("cuts")).select(
            "*", inline("cuts")
        )
        confusion_df = counts_df.withColumns(
            {
                "false_negatives": col("total_delayed") - col("true_positives"),
                "true_negatives": col("total_on_time") - col("false_positives"),
            }
        )
        return with_classification_metrics(confusion_df).select(
            *self._by,
            "cut",
            "scored_flights",
            col("total_delayed").alias("delayed_flights"),
            "threshold",
            *CONFUSION_COUNTS,
            *RATE_METRICS,
            *CURVE_METRICS,
        )

    def _totals(self, *extra_aggs: Column) -> DataFrame:
        # Mann-Whitney U: count pairs where the delayed flight scores higher; ties count as half.
        concordant_pairs = F.sum(
            (col("true_positives") - col("delayed") / 2) * col("on_time")
        )
        delayed = F.sum("delayed")
        on_time = F.sum("on_time")
        return self._points.groupBy(*self._by).agg(
            (delayed + on_time).alias("scored_flights"),
            try_divide(concordant_pairs, delayed.cast("double") * on_time).alias(
                "roc_auc"
            ),
            when(on_time > 0, _pr_auc()).alias("pr_auc"),
            try_divide(delayed, delayed + on_time).alias("prevalence"),
            *extra_aggs,
            delayed.alias("total_delayed"),
            on_time.alias("total_on_time"),
        )

    def _with_extra_point(
        self, point_cols: list[Column], extra_values: tuple
    ) -> DataFrame:
        """Return a curve plus its no-predicted-positives point, emitted by the top score's row."""
        is_top_score = _predicted_positives() == col("delayed") + col("on_time")
        curve_df = self._points.filter(_has_both_classes()).withColumn(
            "point", struct(*point_cols)
        )
        extra_point = struct(*map(lit, extra_values)).cast(
            curve_df.schema["point"].dataType.toNullable()
        )
        points = when(is_top_score, array(extra_point, "point")).otherwise(
            array("point")
        )
        return curve_df.select(*self._by, inline(points))


def compute_confusion_counts(
    scored_df: DataFrame, threshold: float = DEFAULT_THRESHOLD, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the four confusion counts at a fixed threshold, without building a curve."""
    predicted = col(PROBABILITY) >= threshold
    actual = is_delayed()
    conditions = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    )
    return (
        scored_df.groupBy(*by)
        .agg(*map(count_if, conditions))
        .toDF(*by, *CONFUSION_COUNTS)
    )


def build_confusion_matrix(counts_df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the counts into four rows of ``actual_class``, ``predicted_class``, ``flights``."""
    classes_by_col = {
        "true_negatives": (ON_TIME, ON_TIME),
        "false_positives": (ON_TIME, DELAYED),
        "false_negatives": (DELAYED, ON_TIME),
        "true_positives": (DELAYED, DELAYED),
    }
    cells = [
        struct(
            lit(actual).alias("actual_class"),
            lit(predicted).alias("predicted_class"),
            col(count_col).alias("flights"),
        )
        for count_col, (actual, predicted) in classes_by_col.items()
    ]
    return counts_df.select(*id_cols, inline(array(*cells)))


def with_classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts; a zero denominator gives 0."""
    tp, fp, fn, tn = map(col, CONFUSION_COUNTS)
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    return counts_df.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision": precision,
            "recall": recall,
            "f1": ratio_or_zero(2 * precision * recall, precision + recall),
        }
    )


def approximate_roc_auc(
    scored_df: DataFrame, by: Sequence[str] = BY_MODEL, num_quantiles: int = 1000
) -> DataFrame:
    """Approximate ROC AUC in one pass and bounded memory, to within ``1.4 / num_quantiles``.

    Each class is summarized by evenly spaced quantiles from a mergeable sketch. This shifts its
    score distribution by at most ``0.5 / num_quantiles``, plus ``0.2 / num_quantiles`` of sketch
    error, regardless of how the scores are distributed or tied.
    """
    levels = [(index + 0.5) / num_quantiles for index in range(num_quantiles)]

    def class_quantiles(in_class: Column) -> Column:
        percentages = expr(f"array({', '.join(f'{level}D' for level in levels)})")
        return percentile_approx(
            when(in_class, col(PROBABILITY)), percentages, 5 * num_quantiles
        )

    delayed_quantiles = class_quantiles(is_delayed())
    on_time_quantiles = class_quantiles(~is_delayed())
    sketches_df = scored_df.groupBy(*by).agg(
        count("*").alias("scored_flights"),
        count_if(is_delayed()).alias("delayed_flights"),
        create_map(lit(True), delayed_quantiles, lit(False), on_time_quantiles).alias(
            "classes"
        ),
    )
    group_cols = (*by, "scored_flights", "delayed_flights")
    quantile_scores_df = sketches_df.select(
        *group_cols, explode("classes").alias(LABEL, "scores")
    ).select(*group_cols, LABEL, explode("scores").alias(PROBABILITY))
    cumulative_delayed = F.sum("delayed").over(
        Window.partitionBy(*group_cols).orderBy(desc("score"))
    )
    concordant_pairs = (cumulative_delayed - col("delayed") / 2) * col("on_time")
    return (
        count_labels_by_score(quantile_scores_df, group_cols)
        .withColumn("pairs_won", concordant_pairs)
        .groupBy(*group_cols)
        .agg(
            try_divide(F.sum("pairs_won"), F.sum("delayed") * F.sum("on_time")).alias(
                "roc_auc"
            )
        )
    )


def _has_both_classes() -> Column:
    return (col("total_delayed") > 0) & (col("total_on_time") > 0)


def _predicted_positives() -> Column:
    return col("true_positives") + col("false_positives")


def _precision() -> Column:
    return try_divide("true_positives", _predicted_positives())


def _recall() -> Column:
    return try_divide("true_positives", "total_delayed")


def _smoothed_f1() -> Column:
    precision, recall = _precision(), _recall()
    return 2 * precision * recall / (precision + recall + F1_SMOOTHING)


def _threshold_sweep_columns() -> list[Column]:
    return [
        col("threshold"),
        _precision().alias("precision"),
        _recall().alias("recall"),
        _smoothed_f1().alias("f1"),
    ]


def _pr_auc() -> Column:
    """Return the aggregate expression for trapezoidal PR AUC.

    Subtracting a row's own counts from its cumulative counts gives the previous point, so no
    ``lag`` is needed.
    """
    delayed = col("delayed")
    prev_predicted_positives = _predicted_positives() - delayed - col("on_time")
    prev_precision = try_divide(
        col("true_positives") - delayed, prev_predicted_positives
    )
    mean_precision = (_precision() + coalesce(prev_precision, lit(1.0))) / 2
    return try_divide(F.sum(mean_precision * delayed), F.sum(delayed))


def _counts_at_threshold(threshold: float) -> Column:
    is_predicted_positive = (col("threshold") >= threshold).cast("long")
    return struct(
        lit(threshold).cast("double").alias("threshold"),
        F.sum(is_predicted_positive * col("delayed")).alias("true_positives"),
        F.sum(is_predicted_positive * col("on_time")).alias("false_positives"),
    )


def _counts_at_best_threshold(min_recall: float) -> Column:
    ranking_key = struct(_recall() >= min_recall, _smoothed_f1(), -col("threshold"))
    threshold_counts = struct("threshold", "true_positives", "false_positives")
    return max_by(threshold_counts, when(_has_both_classes(), ranking_key))
