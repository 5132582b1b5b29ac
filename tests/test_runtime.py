from types import SimpleNamespace

import pytest

from tarmac import runtime


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_intermediate_results_use_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.new_scratch_path(spark, "example").startswith(
        f"{checkpoint_dir}/example-"
    )
    checkpointed_rdd = (
        runtime.materialize(spark.range(3))._jdf.queryExecution().logical().rdd()
    )
    assert checkpoint_dir in checkpointed_rdd.getCheckpointFile().get()


def test_collect_summary_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_COLLECTED_ROWS", 5)
    assert len(runtime.collect_summary(spark.range(5), "models")) == 5
    with pytest.raises(ValueError, match="at most 5 models"):
        runtime.collect_summary(spark.range(6), "models")
