"""Staging of intermediate results in shared storage, so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar, copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from perkwise.sources.filesystem import StagingFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CONCURRENT_ACTIONS = 8

# Fallback folder for local-mode sessions with no checkpoint directory. Applications may set it.
single_machine_folder: str | None = None

_staging_scope: ContextVar[list[StagingFolder] | None] = ContextVar(
    "staging_scope", default=None
)
# Per session: the number of active writes using shuffle cleanup, and the setting to restore.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors can access.

    It may be unset only in local mode, where the fallback is
    `single_machine_folder` and then the SQL warehouse directory.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return single_machine_folder or spark.conf.get("spark.sql.warehouse.dir").rstrip(
        "/"
    )


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if given, otherwise a unique path for this run in the shared folder."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame, spark: SparkSession | None = None, release_shuffles: bool = False
) -> DataFrame:
    """Write `frame` to a new Parquet table and read it back in `spark` or its own session.

    Unlike caching, this truncates the lineage and survives executor loss. Unlike a row-based
    checkpoint, it allows column pruning and gives joins accurate size statistics. The table is
    deleted when the enclosing `staging_scope` exits, or at application exit if there is none.

    Args:
        release_shuffles: delete the DataFrame's shuffle files as soon as the table is written,
            instead of waiting for the next JVM garbage collection.
    """
    spark = spark or frame.sparkSession
    folder = StagingFolder(spark, get_shared_folder(spark))
    with (
        _shuffle_cleanup_enabled(frame.sparkSession)
        if release_shuffles
        else nullcontext()
    ):
        frame.write.mode("errorifexists").parquet(folder.path)
    return _read_staged(spark, folder, frame.schema)


def materialize_sequentially(frames: Iterable[DataFrame]) -> DataFrame:
    """Materialize one or more DataFrames into a single table, appending them one at a time."""
    folder = None
    for frame in frames:
        spark = frame.sparkSession
        folder = folder or StagingFolder(spark, get_shared_folder(spark))
        with _shuffle_cleanup_enabled(spark):
            frame.write.mode("append").parquet(folder.path)
    return _read_staged(spark, folder, frame.schema)


def materialize_result(
    spark: SparkSession, build: Callable[..., DataFrame], *args: Any
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it staged."""
    outer_context = copy_context()
    with staging_scope(spark):
        return outer_context.run(materialize, build(*args), release_shuffles=True)


def _read_staged(
    spark: SparkSession, folder: StagingFolder, schema: StructType
) -> DataFrame:
    if (scope := _staging_scope.get()) is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return spark.read.schema(schema).parquet(folder.path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. The setting is session-wide, so the last thread to exit restores it."""
    with _shuffle_cleanup_lock:
        ref_count, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_SETTING),
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        _shuffle_cleanup_state[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original_value = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this scope on exit, so that long runs do not accumulate them."""
    folders: list[StagingFolder] = []
    token = _staging_scope.set(folders)
    try:
        yield
    finally:
        _staging_scope.reset(token)
        for folder in folders:
            folder.remove()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
