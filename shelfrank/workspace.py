"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors. It must be configured unless Spark runs in local mode."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared root. It is deleted when its scope or the application exits."""
    return _create_folder_with_cleanup(spark, purpose)[0]


def _create_folder_with_cleanup(
    spark: SparkSession, purpose: str
) -> tuple[str, Callable[[], None]]:
    folder = f"{get_shared_root(spark)}/shelfrank-{purpose}-{uuid4().hex}"
    cleanup = folders.create_temp_folder(spark, folder)
    if (scope := _scope.get()) is not None:
        scope.callback(cleanup)
    return folder, cleanup


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Intended for long-running applications."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table in shared scratch storage and read it back in ``spark``.

    Unlike a cache, the table survives executor loss, truncates the lineage and has accurate size
    statistics, which Spark uses to choose between broadcast and shuffle joins.
    """
    return write_table(
        rows,
        f"{create_scratch_folder(spark or rows.sparkSession, 'table')}/rows",
        spark,
    )


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so that aggregations and joins on that key avoid a shuffle."""
    spark = rows.sparkSession
    table_name = f"shelfrank_{uuid4().hex}"
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=f"{create_scratch_folder(spark, 'table')}/rows"
    )
    try:
        return spark.table(table_name).select(rows.columns)
    finally:
        # This drops only the catalog entry. The files remain, and the DataFrame keeps its bucketing metadata.
        spark.sql(f"DROP TABLE {table_name}")


def find_bucket_keys(spark: SparkSession, num_buckets: int) -> list[int]:
    """Return, for each bucket in order, an integer key that Spark hashes to that bucket."""
    candidates = spark.range(64 * num_buckets, numPartitions=1).selectExpr(
        "int(id) AS key"
    )
    bucket_keys = (
        candidates.selectExpr("key", f"pmod(hash(key), {num_buckets}) AS bucket")
        .groupBy("bucket")
        .min("key")
    )
    return [key for _, key in sorted(bucket_keys.collect())]


def build_table(
    spark: SparkSession, build_fn: Callable[[], DataFrame], path: str | None = None
) -> DataFrame:
    """Write the result of ``build_fn`` to scratch storage or a new ``path``, and clean up intermediate data.

    Shuffle files are deleted as soon as each step finishes, and scratch tables once the result is
    written. A sequence of such jobs therefore needs no more disk space than the largest of them.
    """
    path = path or f"{create_scratch_folder(spark, 'table')}/rows"
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope():
            return write_table(build_fn(), path, spark)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)


def build_table_if_absent(
    spark: SparkSession, build_fn: Callable[[], DataFrame], folder: str, name: str
) -> DataFrame:
    """Like ``build_table``, but persist the table in ``folder`` and skip ``build_fn`` if a completed output exists.

    Each attempt writes to a unique path, so partial output from an interrupted run is never read and cannot block a retry.
    """
    if completed := folders.list_completed_outputs(spark, folder, f"{name}-"):
        return spark.read.parquet(f"{folder}/{completed[0]}")
    return build_table(spark, build_fn, f"{folder}/{name}-{uuid4().hex}")


class IterationCheckpointer:
    """Checkpoints an iterative computation in which each result is read only to compute the next one."""

    def __init__(self) -> None:
        self._remove_last: Callable[[], None] = lambda: None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint."""
        folder, cleanup = _create_folder_with_cleanup(rows.sparkSession, "table")
        checkpoint = write_table(rows, f"{folder}/rows")
        self._remove_last()
        self._remove_last = cleanup
        return checkpoint


@dataclass(frozen=True)
class DerivedTables:
    """An on-disk cache of named tables that can be recomputed at any time. Tables found in ``folder`` are reused.

    Missing tables are computed and written to ``folder`` if ``keep`` is set, or to scratch storage otherwise.
    """

    folder: str | None = None
    keep: bool = False

    def get(
        self, spark: SparkSession, name: str, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        if self.folder and folders.exists(spark, f"{path}/_SUCCESS"):
            return spark.read.parquet(path)
        return write_table(build_fn(), path) if self.keep else materialize(build_fn())


def write_table(
    rows: DataFrame, path: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back. Fails if ``path`` exists."""
    rows.write.parquet(path)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently: the minimum partition count for compute-heavy work."""
    return spark.sparkContext.defaultParallelism


def repartition_by_row_count(
    rows: DataFrame, key: str, row_count: int, per_task: int
) -> DataFrame:
    """Repartition compute-heavy rows by ``key`` to about ``per_task`` rows per partition, with at least one partition per task slot."""
    return rows.repartition(
        max(task_slots(rows.sparkSession), math.ceil(row_count / per_task)), key
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Inputs shared between actions should be read from storage. Spark evaluates lambda functions over
    a DataFrame of literal rows during query planning, which is not thread-safe.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
