"""Probability calibration for class-balanced scores, which overstate the delay risk."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from tarmac.joins import broadcast_if_small, look_up
from tarmac.ml.frame import PROBABILITY, is_delayed
from tarmac.ml.metrics import count_labels_by_score
from tarmac.operators.ordering import BUCKET_COL, get_max_buckets, with_range_buckets
from tarmac.runtime import collect_summary, materialize, create_local_df
from tarmac.schemas import DOUBLE, LONG, STRING, make_struct

MAX_NEWTON_PASSES = 200
BANDS_PER_MERGE = 32

_SIGMOIDS_SCHEMA = make_struct(
    model_name=STRING,
    scored_flights=LONG,
    slope=DOUBLE,
    intercept=DOUBLE,
    brier_before=DOUBLE,
    brier_after=DOUBLE,
)


def build_reliability_table(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare the mean predicted risk with the observed delay rate per model and score bin."""
    bin_index = least(floor(col(PROBABILITY) * num_bins), lit(num_bins - 1)).alias(
        "bin"
    )
    binned_df = scored_df.groupBy("model_name", bin_index).agg(
        count("*").alias("scored_flights"),
        avg(PROBABILITY).alias("avg_predicted_risk"),
        avg(is_delayed().cast("int")).alias("delay_rate"),
    )
    return binned_df.select(
        "model_name",
        (col("bin") / num_bins).alias("score_from"),
        ((col("bin") + 1) / num_bins).alias("score_to"),
        "scored_flights",
        "avg_predicted_risk",
        "delay_rate",
        (col("avg_predicted_risk") - col("delay_rate")).alias("overstatement"),
    )


def fit_sigmoids(scored_df: DataFrame) -> DataFrame:
    """Fit ``sigmoid(slope * score + intercept)`` per model by maximum likelihood (Platt scaling).

    Newton's method needs only a few aggregates per iteration, and one pass over the score counts
    covers all models. The sigmoid's columns are null if no finite maximum exists.
    """
    counts_df = materialize(count_labels_by_score(scored_df))
    score_stats = collect_summary(_compute_score_stats(counts_df), "models")
    solvers = {
        s.model_name: _NewtonSearch.from_profile(s)
        for s in score_stats
        if s.classes_overlap
    }

    for _ in range(MAX_NEWTON_PASSES):
        unconverged = {
            name: solver for name, solver in solvers.items() if not solver.finished
        }
        if not unconverged:
            break
        for loss_terms in _aggregate_log_loss_terms(counts_df, unconverged).collect():
            solvers[loss_terms.model_name].advance(loss_terms)
    else:
        raise ArithmeticError(f"Calibration did not converge for {sorted(unconverged)}")

    def to_result_row(stats: Row) -> tuple:
        solver = solvers.get(stats.model_name)
        slope, intercept, brier = solver.solution() if solver else (None, None, None)
        return stats.model_name, stats.flights, slope, intercept, stats.brier, brier

    return create_local_df(
        scored_df.sparkSession, map(to_result_row, score_stats), _SIGMOIDS_SCHEMA
    )


def apply_sigmoids(
    scored_df: DataFrame, sigmoids_df: DataFrame, score_col: str = PROBABILITY
) -> DataFrame:
    """Add ``calibrated_probability`` from :func:`fit_sigmoids`; null for a model without a fit."""
    coefficients_df = sigmoids_df.select("model_name", "slope", "intercept")
    calibrated = _sigmoid(col("slope") * col(score_col) + col("intercept"))
    return look_up(scored_df, coefficients_df, ["model_name"]).select(
        *scored_df.columns, calibrated.alias("calibrated_probability")
    )


@dataclass
class _NewtonSearch:
    """Newton solver for one model's ``(slope, intercept)`` on centred, unit-range scores."""

    centre: float
    unit: float
    point: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    loss: float = math.inf
    brier: float | None = None
    finished: bool = False

    @classmethod
    def from_profile(cls, stats: Row) -> "_NewtonSearch":
        base_log_odds = math.log(stats.delayed / (stats.flights - stats.delayed))
        return cls(stats.mean_score, stats.score_range, np.array([0.0, base_log_odds]))

    def trial(self) -> tuple[float, ...]:
        return self.centre, self.unit, *(self.point + self.step).tolist()

    def advance(self, terms: Row) -> None:
        """Accept the trial point and compute the next step, or halve the step if the loss rose."""
        if terms.loss > self.loss * (1 + 1e-10):
            self.step /= 2
            return
        self.point, self.loss, self.brier = (
            self.point + self.step,
            terms.loss,
            terms.brier,
        )
        hessian = [
            [terms.curvature_xx, terms.curvature_x],
            [terms.curvature_x, terms.curvature],
        ]
        self.step = np.linalg.lstsq(
            hessian, [terms.residual_x, terms.residual], rcond=0
        )[0]
        self.finished = bool(
            np.all(np.abs(self.step) <= 1e-9 * (1 + np.abs(self.point)))
        )

    def solution(self) -> tuple[float, float, float]:
        """Return the slope and intercept on the original score scale, and the Brier score."""
        centre, scale, slope, intercept = self.trial()
        return slope / scale, intercept - slope * centre / scale, self.brier


def _compute_score_stats(counts_df: DataFrame) -> DataFrame:
    score = col("score")
    flights = col("delayed") + col("on_time")
    delayed, on_time = (when(col(name) > 0, score) for name in ("delayed", "on_time"))
    classes_overlap = (F.min(delayed) < F.max(on_time)) & (
        F.min(on_time) < F.max(delayed)
    )
    return counts_df.groupBy("model_name").agg(
        F.sum(flights).alias("flights"),
        (F.sum(flights * score) / F.sum(flights)).alias("mean_score"),
        (F.max(score) - F.min(score)).alias("score_range"),
        classes_overlap.alias("classes_overlap"),
        _brier_score(score).alias("brier"),
        F.sum("delayed").alias("delayed"),
    )


def _aggregate_log_loss_terms(
    counts_df: DataFrame, solvers: dict[str, _NewtonSearch]
) -> DataFrame:
    """Aggregate the log loss and its first and second derivatives at each model's trial point."""
    trials_df = create_local_df(
        counts_df.sparkSession,
        [(name, *solver.trial()) for name, solver in solvers.items()],
        make_struct(
            model_name=STRING,
            centre=DOUBLE,
            unit=DOUBLE,
            slope=DOUBLE,
            intercept=DOUBLE,
        ),
    )
    x = col("x")
    log_odds = col("log_odds")
    fitted = col("fitted")
    evaluated_df = (
        counts_df.join(broadcast_if_small(trials_df, len(solvers)), "model_name")
        .withColumn("x", (col("score") - col("centre")) / col("unit"))
        .withColumn("log_odds", col("slope") * x + col("intercept"))
        .withColumn("fitted", _sigmoid(log_odds))
    )
    delayed = col("delayed")
    on_time = col("on_time")
    residual = delayed - (delayed + on_time) * fitted
    curvature = (delayed + on_time) * fitted * (1 - fitted)
    return evaluated_df.groupBy("model_name").agg(
        F.sum(delayed * _softplus(-log_odds) + on_time * _softplus(log_odds)).alias(
            "loss"
        ),
        F.sum(residual).alias("residual"),
        F.sum(residual * x).alias("residual_x"),
        F.sum(curvature).alias("curvature"),
        F.sum(curvature * x).alias("curvature_x"),
        F.sum(curvature * x * x).alias("curvature_xx"),
        _brier_score(fitted).alias("brier"),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _softplus(value: Column) -> Column:
    """Compute ``log(1 + exp(value))`` without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def _brier_score(probability: Column) -> Column:
    delayed = col("delayed")
    on_time = col("on_time")
    complement = 1 - probability
    squared_error = (
        delayed * complement * complement + on_time * probability * probability
    )
    return F.sum(squared_error) / F.sum(delayed + on_time)


def fit_isotonic_steps(
    scored_df: DataFrame, buckets_per_merge: int = BANDS_PER_MERGE
) -> DataFrame:
    """Fit an isotonic regression of delay rate on score for each model and return its steps.

    Adjacent violators can be pooled in any order with the same result, so each score bucket is
    pooled independently and the few remaining steps are pooled again in progressively wider
    buckets. MLlib's implementation runs its final pass on one machine and compares rounded rates.
    """
    steps_df = with_range_buckets(count_labels_by_score(scored_df), "score").select(
        "model_name",
        BUCKET_COL,
        col("score").alias("min_score"),
        col("score").alias("max_score"),
        (col("delayed") + col("on_time")).alias("flights"),
        col("delayed").alias("delayed_flights"),
    )
    steps_df = _pool_within_bands(steps_df)
    num_buckets = get_max_buckets(scored_df)
    while num_buckets > 1:
        rebucketed_df = steps_df.withColumn(
            BUCKET_COL, floor(col(BUCKET_COL) / buckets_per_merge)
        )
        steps_df = _pool_within_bands(rebucketed_df)
        num_buckets = math.ceil(num_buckets / buckets_per_merge)
    delay_rate = col("delayed_flights") / col("flights")
    return steps_df.drop(BUCKET_COL).withColumn("calibrated_probability", delay_rate)


def _pool_within_bands(steps_df: DataFrame) -> DataFrame:
    def pool_adjacent_violators(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pooled = []
        for batch in filter(len, batches):
            pooled = [_merge_adjacent_violators(pa.concat_batches([*pooled, batch]))]
        yield from pooled

    sorted_df = steps_df.repartition("model_name", BUCKET_COL).sortWithinPartitions(
        "model_name", BUCKET_COL, "min_score"
    )
    return sorted_df.mapInArrow(pool_adjacent_violators, steps_df.schema)


def _merge_adjacent_violators(steps: pa.RecordBatch) -> pa.RecordBatch:
    """Repeatedly merge all runs of sorted steps with non-increasing rates until none remain."""
    model, bucket, _, _, flights, delayed = (
        c.to_numpy(zero_copy_only=False) for c in steps.columns
    )
    is_bucket_start = np.concatenate(
        [[True], (model[1:] != model[:-1]) | (bucket[1:] != bucket[:-1])]
    )
    if flights.sum() >= 2**31:
        # Rates are compared by cross-multiplying, which could overflow int64.
        flights = flights.astype(object)
        delayed = delayed.astype(object)
    first_rows = np.arange(len(steps))
    while True:
        is_run_start = is_bucket_start[first_rows]
        is_run_start[1:] |= delayed[:-1] * flights[1:] < delayed[1:] * flights[:-1]
        if is_run_start.all():
            break
        starts = np.flatnonzero(is_run_start)
        flights = np.add.reduceat(flights, starts)
        delayed = np.add.reduceat(delayed, starts)
        first_rows = first_rows[starts]
    max_scores = steps["max_score"].take(np.append(first_rows[1:], len(steps)) - 1)
    columns = [*steps.take(first_rows).columns[:3], max_scores, flights, delayed]
    return pa.record_batch(columns, schema=steps.schema)
