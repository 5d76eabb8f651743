"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results that are reused, or that must stay stable across task retries, are written here as Parquet.
They then survive executor loss, and Spark gets size statistics and can prune unused columns.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from broadsheet.session import is_local
from broadsheet.sources.locations import TemporaryLocation

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

PARQUET_CODEC = "zstd"

_scope: ContextVar[list[TemporaryLocation] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to one in the warehouse if all executors can access it."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
        if folder.startswith("file:") and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory that is deleted when the enclosing `scratch_scope` exits, or otherwise on application exit."""
    location = TemporaryLocation(spark, shared_folder(spark), label)
    if (scratch_dirs := _scope.get()) is not None:
        scratch_dirs.append(location)
    return location.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in long-running jobs."""
    scratch_dirs: list[TemporaryLocation] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for location in scratch_dirs:
            location.discard()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in the block, unless the session already sets that option.

    By default, shuffle files remain until garbage collection, so a job needs disk space for all its steps at once.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None):
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to scratch storage and read it back, so it is computed only once."""
    return _write_and_reload(df, create_scratch_dir(df.sparkSession, label))


def materialize_and_clean_up(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `step`, then delete its intermediate scratch tables and shuffle files."""
    folder = create_scratch_dir(spark, label)
    with scratch_scope(), short_lived_shuffles(spark):
        return _write_and_reload(step(), folder)


def iterate(
    step: Callable[[DataFrame | None], DataFrame],
    df: DataFrame | None,
    num_iterations: int,
) -> DataFrame | None:
    """Apply `step` repeatedly to its own result, which it must `materialize`. Only the latest result stays on disk."""
    parent_scope, previous_dirs = _scope.get(), []
    for _ in range(num_iterations):
        current_dirs: list[TemporaryLocation] = []
        token = _scope.set(current_dirs)
        try:
            df = step(df)
        finally:
            _scope.reset(token)
            if parent_scope is not None:
                parent_scope.extend(current_dirs)
        for location in previous_dirs:
            location.discard()
        previous_dirs = current_dirs
    return df


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows", compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
