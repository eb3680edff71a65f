"""Shared Spark session utilities: scratch storage, checkpointing and concurrent actions."""

from __future__ import annotations

import atexit
import itertools
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
Materializer = Callable[[DataFrame], DataFrame]

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder that lasts as long as the process.
    On a cluster the setting is required, because one machine's disk is lost with the machine.
    """
    sc = spark.sparkContext
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or current_dir
            or _local_folder(sc.master)
        )
        if (
            current_dir is None
            or urlsplit(checkpoint_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors of {master} share."
        )
    temp_dir = tempfile.mkdtemp(prefix="tapmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that writes an intermediate result to the shared directory as Parquet and reads it back.

    Unlike a checkpoint, a Parquet table supports column pruning and has size statistics. A step's shuffle files are
    deleted as soon as it is written, and the tables when the ``with`` block exits, so a job's disk usage is that
    of its largest step. Call :func:`materialize` on any DataFrame that must outlive the block.
    """
    scratch_dir = scratch_folder(spark, purpose)
    step_counter = itertools.count()

    def materialize_step(rows: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/step-{next(step_counter)}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        with session_settings(spark, {_SHUFFLE_CLEANUP_SETTING: True}):
            yield materialize_step
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so one job's straggler tasks overlap with the other jobs.

    Actions inherit the caller's job group. Results are in input order; a failure is raised after all actions finish.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        return [
            future.result() for future in [pool.submit(target) for target in targets]
        ]
