import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id

from tarmac.ml.frame import LABEL
from tarmac.ml.sampling import (
    compute_test_counts,
    number_duplicates,
    sample_rows,
    stratified_split,
)
from tarmac.queries import preparation
from tests.helpers import assert_same_rows, run_reference_query, create_df, rows_of

SCHEMA = f"a int, b int, {LABEL} int"
ROWS = [(n, n % 7, int(n % 5 == 0)) for n in range(601)] + [
    (None, 1, 0),
    (1, None, 0),
] * 200


@pytest.mark.parametrize(
    "delayed, on_time, wanted",
    [
        (20, 80, (4, 16)),
        (1, 0, (1, 0)),
        (1, 1, (1, 0)),
        (1, 10, (0, 3)),
        (0, 0, (0, 0)),
    ],
)
def test_holdout_counts_per_class(delayed, on_time, wanted):
    counts = compute_test_counts({True: delayed, False: on_time})
    assert (counts[True], counts[False]) == wanted


@pytest.mark.parametrize("size", [0, 1, 500, 1001, 5000, None])
def test_samples_exact_size_without_replacement(spark, size):
    sampled_rows = Counter(rows_of(sample_rows(create_df(spark, ROWS, SCHEMA), size)))
    assert sampled_rows.total() == len(ROWS[:size])
    assert sampled_rows <= Counter(ROWS)


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark):
    original_df = create_df(spark, ROWS, SCHEMA)
    reordered_df = create_df(spark, ROWS[::-1], SCHEMA).repartition(3)
    for sampler in (stratified_split, lambda df, seed: sample_rows(df, 100, seed)):
        baseline = Counter(rows_of(sampler(original_df, seed=42)))
        assert baseline == Counter(rows_of(sampler(reordered_df, seed=42)))
        assert baseline != Counter(rows_of(sampler(original_df, seed=43)))


def test_split_distributes_duplicates_across_train_and_test(spark):
    split_df = stratified_split(
        create_df(spark, [(1, 1, 1)] * 1000 + [(1, 1, 0)] * 4001, SCHEMA)
    )
    assert_same_rows(
        split_df.groupBy("split_name", LABEL).count(),
        [("test", 1, 200), ("test", 0, 801), ("train", 1, 800), ("train", 0, 3200)],
    )


def test_number_duplicates_spreads_skewed_rows_across_partitions(spark):
    numbered_df = number_duplicates(
        create_df(spark, [(7,)] * 1005 + [(8,)], "a int"), copies_per_task=10
    )
    assert_same_rows(numbered_df, [(8, 1), *((7, n) for n in range(1, 1006))])
    partition_counts = numbered_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 300


def test_split_preserves_rows_and_has_exact_size_and_balanced_groups(spark, data_dir):
    split_df = preparation.stratified_split(spark, data_dir)
    assert_same_rows(
        split_df.drop("split_name"), run_reference_query("model_frame", data_dir)
    )

    split_pdf = split_df.toPandas().assign(is_test=lambda pdf: pdf.split_name == "test")
    assert split_pdf.is_test.sum() == math.ceil(len(split_pdf) / 5)
    assert (
        abs(
            split_pdf[split_pdf.is_test][LABEL].sum()
            - split_pdf.is_test.sum() * split_pdf[LABEL].mean()
        )
        <= 0.5
    )
    for column in ("month", "op_unique_carrier", "origin"):
        group_stats = (
            split_pdf.groupby(column)
            .is_test.agg(["mean", "size"])
            .query("size >= 1000")
        )
        assert (
            (group_stats["mean"] - 0.2).abs() <= 2 / group_stats["size"] ** 0.5
        ).all()


def test_model_rows_are_sampled_uniformly(spark, data_dir):
    samples_df = preparation.sample_model_rows(spark, data_dir)
    population = run_reference_query("model_frame", data_dir)
    assert_same_rows(
        samples_df.where("sample_size = 500000").drop("sample_size"), population
    )

    sample_pdf = samples_df.where("sample_size = 10000").toPandas()
    assert len(sample_pdf) == 10_000
    for column in (LABEL, "month", "day_of_week", "op_unique_carrier", "origin"):
        proportions = population.to_pandas()[column].value_counts(normalize=True)
        for value, proportion in proportions[proportions >= 0.01].items():
            error = abs((sample_pdf[column] == value).mean() - proportion)
            assert error <= 5 * math.sqrt(
                proportion * (1 - proportion) / len(sample_pdf)
            )


def test_split_is_backed_by_parquet_files(spark):
    files = stratified_split(create_df(spark, ROWS, SCHEMA)).inputFiles()
    assert files and all(name.endswith(".parquet") for name in files)


def test_split_hashing_is_excluded_from_whole_stage_codegen(spark, capsys):
    flights_df = spark.range(50_000).withColumn(LABEL, (col("id") % 5 == 0).cast("int"))
    stratified_split(flights_df).where("split_name = 'test'").select("id").explain()
    (hash_plan_line,) = (
        line for line in capsys.readouterr().out.splitlines() if "xxhash64" in line
    )
    assert hash_plan_line.lstrip(" +-").startswith("Filter")


def test_prefiltered_sample_materializes_fewer_rows_and_matches_unfiltered(
    spark, monkeypatch
):
    df = spark.range(30_000).select(nullif(col("id") % 20_000, lit(7)).alias("a"))

    def count_materialized_rows(sample_df) -> int:
        return spark.read.parquet(*sample_df.inputFiles()).count()

    prefiltered_df = sample_rows(df, 300)
    assert count_materialized_rows(prefiltered_df) < 600

    excessive_margin = 10_000
    insufficient_margin = -10
    for margin in (excessive_margin, insufficient_margin):
        monkeypatch.setattr("tarmac.ml.sampling._SPARE_DEVIATIONS", margin)
        unfiltered_df = sample_rows(df, 300)
        assert count_materialized_rows(unfiltered_df) == 20_000
        assert_same_rows(prefiltered_df, unfiltered_df)
