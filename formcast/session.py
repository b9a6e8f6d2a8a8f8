"""Spark session setup, shared checkpoint storage, and concurrent execution of independent actions."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from urllib.parse import urlsplit
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from formcast.sources import paths

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Thread pool size for concurrent actions. Any further actions are queued.
MAX_CONCURRENT_ACTIONS = 8

_setting_locks = WeakKeyDictionary()
_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The library also works in any other session."""
    builder = SparkSession.builder.appName("formcast").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for actions run inside the block, and restore it on exit."""
    with _setting_locks.setdefault(spark, threading.RLock()):
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def wide_row_codegen_scope(spark: SparkSession) -> AbstractContextManager:
    """Return a context for actions on wide rows that keeps whole-stage codegen within the JIT's method size limit."""
    return setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables, which must be accessible to every executor.

    The directory is under ``spark.checkpoint.dir``. If that is unset, only a local session falls back to a
    temporary directory, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or urlsplit(configured_dir).path.strip("./") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that the whole cluster shares."
            )
        temp_dir = tempfile.mkdtemp(prefix="formcast-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories and checkpoints created inside the block on exit.

    DataFrames backed by them must not be used after the block ends.
    """
    scratch_paths = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            paths.remove(spark, path)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory on shared storage, deleted when its ``scratch_scope`` (if any) or the application ends."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/work-{uuid.uuid4().hex}"
    paths.create_temp_dir(spark, scratch_dir)
    _scoped_scratch_paths.get([]).append(scratch_dir)
    return scratch_dir


def materialize_scratch_table(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Materialize ``rows`` as Parquet on shared storage, partitioned by ``partition_columns``.

    Unlike a checkpoint, the result supports column pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(
        create_scratch_dir(rows.sparkSession), rows, *partition_columns
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` as a scratch table and immediately delete its intermediate scratch data."""
    result_dir = create_scratch_dir(spark)
    with scratch_scope(spark):
        return _write_and_read_back(result_dir, compute())


def _write_and_read_back(
    directory: str, rows: DataFrame, *partition_columns: str
) -> DataFrame:
    path = paths.table_path(directory, "rows")
    rows.write.parquet(
        path, partitionBy=list(partition_columns) or None, compression="zstd"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that the result is cheap to reuse and survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    checkpoint_df = rows.checkpoint()
    _scoped_scratch_paths.get([]).append(_get_checkpoint_path(checkpoint_df))
    return checkpoint_df


def release_checkpoint(checkpoint_df: DataFrame) -> None:
    """Delete a checkpoint created in the current ``scratch_scope`` without waiting for the scope to exit."""
    scratch_paths = _scoped_scratch_paths.get([])
    path = _get_checkpoint_path(checkpoint_df)
    if path in scratch_paths:
        scratch_paths.remove(path)
        paths.remove(checkpoint_df.sparkSession, path)


def _get_checkpoint_path(checkpoint_df: DataFrame) -> str:
    return checkpoint_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()


def checkpoint_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(checkpointed, df) for df in dfs]
    )


def get_num_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    return list(iter_concurrent_results(spark, *actions))


def iter_concurrent_results(
    spark: SparkSession, *actions: Callable[[], object]
) -> Iterator:
    """Like ``run_concurrently``, but yield each result without waiting for later actions to finish."""
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        yield from (future.result() for future in futures)
