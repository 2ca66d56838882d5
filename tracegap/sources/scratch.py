"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``.

What is written there survives the loss of any executor. The command line and the streaming jobs
clear their own intermediate steps; for the rest, give the folder a retention rule.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tracegap.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Step = Callable[[DataFrame], DataFrame]

_step_cleanup_paths: ContextVar[list[str]] = ContextVar("steps_to_clear")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="tracegap-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/tracegap/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate a DataFrame eagerly and return the result with its lineage truncated.

    The result is written to Parquet rather than checkpointed so that downstream plans get column
    pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    _step_cleanup_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[list[str]]:
    """Track the directories that ``materialize`` creates inside the block and delete them on exit."""
    created_paths: list[str] = []
    token = _step_cleanup_paths.set(created_paths)
    try:
        yield created_paths
    finally:
        _step_cleanup_paths.reset(token)
        _remove_paths(spark, created_paths)


def apply_steps_with_checkpoints(
    rows: DataFrame, steps: Iterable[Step], checkpoint: Step = materialize
) -> DataFrame:
    """Apply steps in order and checkpoint each result, keeping at most two checkpoints at a time.

    After each checkpoint, the previous one is deleted along with any intermediate results that the
    step materialized.
    """
    spark, latest_paths = rows.sparkSession, []
    try:
        for step in steps:
            with temporary_steps(spark) as created_paths:
                rows = checkpoint(step(rows))
                stale_paths, latest_paths = latest_paths, [created_paths.pop()]
            _remove_paths(spark, stale_paths)
    finally:
        _step_cleanup_paths.get([]).extend(latest_paths)
    return rows


def _remove_paths(spark: SparkSession, paths: list[str]) -> None:
    for path in paths:
        files.remove_owned_path(spark, path)
