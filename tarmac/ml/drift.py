"""Feature drift detection between a model's training data and the flights being scored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, greatest, least, lit, log, when

from tarmac.ml.frame import CODE_FEATURES, NUMERIC_FEATURES

# Continuous features are binned with these widths; other features are compared by exact value.
BIN_WIDTHS = {
    "distance": 250.0,
    "precip_in": 0.125,
    "visibility_mi": 1.0,
    "wind_speed_mph": 5.0,
}
# Lower bound on bin proportions, which keeps the logarithm finite when a period has an empty bin.
MIN_BIN_PROPORTION = 1e-6


def feature_drift(df: DataFrame, is_training: Column) -> DataFrame:
    """Compute each feature's population stability index (PSI) between training and later rows.

    By convention, a PSI under 0.1 is stable and one over 0.25 calls for retraining.
    ``unseen_share`` is the fraction of later rows whose value never occurs in training. The result
    is empty unless both periods have flights.
    """

    def bin_feature(name: str) -> Column:
        value = ceil(col(name) / BIN_WIDTHS[name]) if name in BIN_WIDTHS else col(name)
        return value.cast("string").alias(name)

    features = [*NUMERIC_FEATURES, *CODE_FEATURES]
    counts_df = (
        df.select(is_training.alias("is_training"), *map(bin_feature, features))
        .unpivot("is_training", features, "feature", "value")
        .groupBy("feature", "value")
        .agg(
            count_if("is_training").alias("old"),
            count_if(~col("is_training")).alias("new"),
        )
    )
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("old").alias("training_rows"), F.sum("new").alias("later_rows")
    )
    expected = greatest(col("old") / col("training_rows"), lit(MIN_BIN_PROPORTION))
    actual = greatest(col("new") / col("later_rows"), lit(MIN_BIN_PROPORTION))
    unseen_count = when(col("old") == 0, col("new")).otherwise(0)
    return (
        counts_df.join(
            totals_df.filter(least("training_rows", "later_rows") > 0), "feature"
        )
        .groupBy("feature", "training_rows", "later_rows")
        .agg(
            F.sum((actual - expected) * log(actual / expected)).alias(
                "stability_index"
            ),
            (F.sum(unseen_count) / F.sum("new")).alias("unseen_share"),
        )
    )
