"""Checkpointing that lets a multi-stage job resume after an interruption."""

import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from tarmac.sources.storage import VersionLog
from tarmac.sources.tables import Batch

log = logging.getLogger(__name__)

Stage = Callable[[Batch], object]


def run_stages(
    spark: SparkSession, path: str, settings: object, stages: Mapping[str, Stage]
) -> None:
    """Run the stages in order, writing a checkpoint under ``path`` after each one.

    If the previous run had the same settings and did not finish, its completed stages are skipped.
    A job can still fail between a stage's write and its checkpoint. To stay idempotent, a stage
    that appends tags its rows with the batch ID it receives, which is stable across retries.
    """
    checkpoint_log = VersionLog(spark, path)
    version, run_state = checkpoint_log.current()
    plan = {"settings": repr(settings), "stages": list(stages)}
    if (
        run_state is None
        or run_state["plan"] != plan
        or run_state["finished"] == plan["stages"]
    ):
        run_state = {"id": uuid.uuid4().hex, "plan": plan, "finished": []}

    for name, stage in stages.items():
        if name in run_state["finished"]:
            log.info("Stage %s is already finished", name)
            continue
        log.info("Running stage %s", name)
        stage(Batch(f"run {run_state['id']}: {name}"))
        run_state["finished"].append(name)
        version += 1
        checkpoint_log.publish(version, run_state)
