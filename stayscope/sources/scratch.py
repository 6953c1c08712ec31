"""Intermediate results, kept on shared storage so that they survive the loss of any executor."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from stayscope.sources.storage import NewFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[NewFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    context = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured:
        return configured
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _session_folder(spark: SparkSession, parent: str) -> NewFolder:
    folder = NewFolder(spark, parent)
    folder.remove_at_exit()
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path that lasts as long as the enclosing ``scratch_scope``, or else the application."""
    folder = _scope.get() or _session_folder(spark, get_checkpoint_dir(spark))
    return f"{folder.uri}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Free the scratch space taken inside the block when it ends, as a long-lived job must."""
    folder = NewFolder(spark, get_checkpoint_dir(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside the block, have Spark free a query's shuffle files when it ends, unless the session says otherwise.

    They would stay until a garbage collection, so a long chain of stored steps would keep those of all steps.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def _write_and_read_back(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Compute the rows once into a scratch Parquet table, written with any ``options``, and return that table.

    Besides cutting lineage, this tells Spark the real size of a lookup table before a join is
    planned. Under ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast and the other side is
    never shuffled; above it, the join is a plain shuffle whose hot keys adaptive execution splits.
    """
    return _write_and_read_back(
        rows, scratch_path(rows.sparkSession, "rows"), **options
    )


def frees_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator on a DataFrame store its result and free all other scratch space that it took."""

    @wraps(operator)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = scratch_path(rows.sparkSession, operator.__name__.strip("_"))
        with scratch_scope(rows.sparkSession):
            return _write_and_read_back(operator(rows, *args, **kwargs), path)

    return run
