"""Persist intermediate results to shared storage so they survive executor loss."""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from farelake.errors import InputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise InputError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="farelake-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        log.warning(
            "%s isn't set, so this local session uses %s until it ends",
            CHECKPOINT_SETTING,
            checkpoint_dir,
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a unique workspace path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/farelake/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from ``new_workspace_path`` and delete the directory on exit."""
    workspace = new_workspace_path(spark, label)
    try:
        yield workspace
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(workspace)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint so that plans can reuse it without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialise a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    rows = materialise(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return rows, observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Results are returned in input order. All actions finish before the first error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
