"""Parquet tables with atomic, idempotent commits.

Each commit is written to its own folder and becomes visible once Spark writes the ``_SUCCESS``
marker. Readers therefore never see partial writes, a named commit is never applied twice, and a
DataFrame keeps reading the snapshot it was created from. Files are never deleted or overwritten.
Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.operators.joins import join_skewed
from shelfrank.sources import folders


class Commit(NamedTuple):
    """Metadata for a completed commit. A ``full`` commit is a table snapshot that supersedes all earlier commits."""

    folder: str
    number: int
    full: bool
    name: str

    @classmethod
    def parse(cls, folder: str) -> Commit:
        number, commit_type, _attempt_id, name = folder.removeprefix("commit=").split(
            "-", 3
        )
        return cls(folder, int(number), commit_type == "full", unquote(name))


class CommitTable:
    """A table that supports atomic appends and full replacement."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    def history(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return [
            Commit.parse(folder)
            for folder in folders.list_completed_outputs(
                self.spark, self.path, "commit="
            )
        ]

    def names(self) -> list[str]:
        """Return the names of completed commits, oldest first, skipping unnamed commits."""
        return [commit.name for commit in self.history() if commit.name]

    def read(self) -> DataFrame:
        """Read the current table snapshot."""
        return self._scan(_get_active_commits(self.history())).drop("commit")

    def read_change(self, name: str) -> DataFrame:
        """Read the rows written by the commit with this ``name``."""
        return self._scan(
            [commit for commit in self.history() if commit.name == name]
        ).drop("commit")

    def append(self, rows: DataFrame, name: str | None = None) -> None:
        """Append ``rows``, unless a commit with this ``name`` already exists."""
        self._commit(rows, name, self.history(), full=False)

    def replace(self, rows: DataFrame, name: str | None = None) -> None:
        """Replace the table contents with ``rows``, unless a commit with this ``name`` already exists."""
        self._commit(rows, name, self.history(), full=True)

    def _commit(
        self, rows: DataFrame, name: str | None, history: list[Commit], full: bool
    ) -> None:
        if any(commit.name == name for commit in history):
            return
        number = history[-1].number + 1 if history else 1
        commit_id = f"{number:010d}-{'full' if full else 'part'}-{uuid4().hex[:8]}-{quote(name or '', safe='')}"
        writer = self._writer(rows.selectExpr(*self.schema.names))
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            f"{self.path}/commit={commit_id}"
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("parquet").partitionBy(self.partition_by)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = StructType(list(self.schema)).add("commit", "string")
        reader = self.spark.read.schema(schema)
        if not commits:
            return reader.parquet().limit(0)
        paths = (f"{self.path}/{commit.folder}" for commit in commits)
        return reader.option("basePath", self.path).parquet(*paths).select(schema.names)


class KeyedTable(CommitTable):
    """A merge-on-read table in which an upsert replaces all rows for a key. Key matching is null-safe.

    Rows are hash-partitioned into ``buckets`` by key, or by the subset of key columns in
    ``bucket_by``. Upserts write only the changed keys, and lookups read only the matching buckets.
    A bucket is compacted after ``compact_after`` updates, which bounds the number of commits merged
    on read. Unlike in ``CommitTable``, a ``full`` commit supersedes only the buckets it contains.
    The bucket count is fixed by the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        buckets: int = 1,
        bucket_by: Sequence[str] = (),
        compact_after: int = 16,
    ):
        super().__init__(spark, path, schema, ["bucket"])
        self.key = list(key)
        self.bucket_by = list(bucket_by or key)
        self.compact_after = compact_after
        self.buckets = next(
            (int(bucket.split("of")[1]) for bucket in self._live_parts()), buckets
        )

    def read(self) -> DataFrame:
        """Read each key's rows from the latest commit that contains it."""
        return self._reconcile(self._live_parts().values())

    def read_versions(self) -> DataFrame:
        """Read current rows along with superseded versions not yet compacted. Requires no shuffle."""
        return self._scan(
            [commit for commits in self._live_parts().values() for commit in commits]
        ).drop("commit")

    def read_buckets(self, rows: DataFrame) -> DataFrame:
        """Read the current rows of the buckets that ``rows`` hash to."""
        bucket_commits = self._live_parts()
        if len(bucket_commits) > 1:
            target_buckets = {
                bucket for (bucket,) in rows.select(self._bucket()).distinct().collect()
            }
            bucket_commits = {
                bucket: commits
                for bucket, commits in bucket_commits.items()
                if bucket in target_buckets
            }
        return self._reconcile(bucket_commits.values())

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the current rows that match ``keys``."""
        distinct_keys = keys.select(self.key).distinct()
        return join_skewed(
            self.read_buckets(keys),
            distinct_keys,
            self.key,
            "left_semi",
            nulls_match=True,
        )

    def upsert(self, rows: DataFrame, name: str | None = None) -> None:
        """Upsert ``rows`` by key, unless a commit with this ``name`` already exists, then compact buckets as needed."""
        self._commit(rows, name, self.history(), full=False)
        if to_compact := [
            commits
            for commits in self._live_parts().values()
            if len(commits) > self.compact_after
        ]:
            self.replace(self._reconcile(to_compact))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        bucketed = rows.withColumn("bucket", self._bucket())
        return super()._writer(
            bucketed.hint("rebalance", "bucket") if self.buckets > 1 else bucketed
        )

    def _bucket(self) -> Column:
        hash_cols = (
            F.col(name).cast(self.schema[name].dataType) for name in self.bucket_by
        )
        return F.concat(
            F.pmod(F.xxhash64(*hash_cols), F.lit(self.buckets)).cast("string"),
            F.lit(f"of{self.buckets}"),
        )

    def _live_parts(self) -> dict[str, list[Commit]]:
        """Map each bucket to its commit partitions from the latest full commit onwards, oldest first."""
        history = self.history()
        buckets_by_folder = defaultdict(list)
        bucket_commits = {}
        for folder, bucket in folders.glob_entries(
            self.spark, self.path, "commit=*/bucket=*"
        ):
            buckets_by_folder[folder].append(bucket.removeprefix("bucket="))
        for commit in history:
            for bucket in buckets_by_folder[commit.folder]:
                prior_commits = [] if commit.full else bucket_commits.get(bucket, [])
                bucket_commits[bucket] = [
                    *prior_commits,
                    commit._replace(folder=f"{commit.folder}/bucket={bucket}"),
                ]
        return bucket_commits

    def _reconcile(self, buckets: Collection[list[Commit]]) -> DataFrame:
        base = self._scan([commits[0] for commits in buckets]).drop("commit")
        max_commits = max(map(len, buckets), default=0)
        if max_commits <= 1:
            return base
        updates = self._scan([commit for commits in buckets for commit in commits[1:]])
        if max_commits > 2:
            version_rank = F.expr(
                f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY commit DESC)"
            )
            updates = (
                updates.withColumn("age", version_rank).filter("age = 1").drop("age")
            )
        unchanged_rows = join_skewed(
            base, updates.select(self.key), self.key, "left_anti", nulls_match=True
        )
        return unchanged_rows.union(updates.drop("commit"))


def _get_active_commits(history: list[Commit]) -> list[Commit]:
    """Return the commits from the latest full commit onwards, or all commits if none is full."""
    return history[
        max((index for index, commit in enumerate(history) if commit.full), default=0) :
    ]
