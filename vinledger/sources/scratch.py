"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from vinledger.sources.filesystem import TemporaryFolder

# Parquet options for text-heavy data: zstd produces smaller files than Spark's default codec.
COMPRESSED_WRITE_OPTIONS = {"compression": "zstd"}

_TEMP_FOLDER_BY_DF: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_MATERIALIZED_IN_SCOPE: ContextVar[list[DataFrame]] = ContextVar("made_in_scope")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="vinledger-"))
    elif context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder or context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared temporary folder that is deleted on application exit."""
    return TemporaryFolder(spark, get_checkpoint_folder(spark)).path


def materialize(
    frame: DataFrame,
    scoped: bool = True,
    options: Mapping[str, int | str] | None = None,
) -> DataFrame:
    """Write `frame` to Parquet and read it back, truncating lineage and providing size statistics.

    The files are deleted by `release`, on application exit or, if `scoped`, when the enclosing
    `scratch_scope` exits. `options` are passed to the Parquet writer.
    """
    spark = frame.sparkSession
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    frame.write.options(**(options or {})).parquet(f"{folder.path}/rows")
    materialized = spark.read.schema(frame.schema).parquet(f"{folder.path}/rows")
    _TEMP_FOLDER_BY_DF[materialized] = folder
    if scoped:
        _MATERIALIZED_IN_SCOPE.get([]).append(materialized)
    return materialized


def materialize_and_count(
    frame: DataFrame,
    condition: Column | None = None,
    options: Mapping[str, int | str] | None = None,
) -> tuple[DataFrame, int]:
    """Materialize `frame` and, in the same pass, count all rows or those matching `condition`."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    materialized = materialize(
        frame.observe(observation, count_expr.alias("rows")), options=options
    )
    return materialized, observation.get["rows"]


def release(*frames: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`; ignore other DataFrames."""
    for frame in frames:
        if folder := _TEMP_FOLDER_BY_DF.pop(frame, None):
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all scoped DataFrames materialized inside the block when it exits."""
    scoped_frames: list[DataFrame] = []
    token = _MATERIALIZED_IN_SCOPE.set(scoped_frames)
    try:
        yield
    finally:
        _MATERIALIZED_IN_SCOPE.reset(token)
        release(*scoped_frames)
