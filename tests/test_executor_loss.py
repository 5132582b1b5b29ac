"""Results must not change when shuffle output and cached blocks are lost and recomputed."""

from collections import Counter

import pytest

from tarmac.queries import evaluation, loading, preparation, reports, training
from tests.helpers import rows_of


def simulate_executor_loss(spark):
    """Remove all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        loading.audit_flight_files,
        preparation.stratified_split,
        preparation.encode_categories,
        reports.late_aircraft_cascades,
        evaluation.roc_curve,
        evaluation.isotonic_calibration,
        training.train_logistic,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, tiny_dir, query):
    result = query(spark, tiny_dir)
    expected = Counter(rows_of(result))
    simulate_executor_loss(spark)
    assert Counter(rows_of(result)) == expected
