"""Serve recommendation requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.jobs.serving import Recommender
from shelfrank.sources import schemas
from shelfrank.sources.commits import CommitTable
from shelfrank.streaming.base import StreamJob, deduplicate_stream


class ServeRequestsJob(StreamJob):
    """Appends recommendations exactly once per request ID, even for duplicate or late requests."""

    def __init__(self, spark: SparkSession, folder: str, recommender: Recommender):
        super().__init__(spark, folder)
        self.recommender = recommender.opened()
        self.table = CommitTable(spark, f"{folder}/answers", schemas.RESPONSES)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        requests = deduplicate_stream(
            stream.select("request_id", "user_id", "anchor_id"), ["request_id"]
        )
        return self.for_each_batch(requests, self._answer)

    def read(self) -> DataFrame:
        return self.table.read()

    def _answer(self, requests: DataFrame, batch_id: str) -> None:
        self.table.append(self.recommender.answer(requests), batch_id)
