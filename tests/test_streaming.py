"""Check that streaming output matches batch results across out-of-order micro-batches, a crash and a restart."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfrank.operators.cleaning import CART_KEY
from shelfrank.plans import streams
from shelfrank.plans.shop import ShopDataset
from shelfrank.sources.shop import read_table, stream_table
from shelfrank.streaming.counters import (
    DailyActivityJob,
    InteractionsJob,
    ProductFunnelJob,
    TrendingProductsJob,
)
from shelfrank.streaming.events import DeduplicateCartsJob, IngestEventsJob
from tests.support import (
    assert_same_rows,
    configured,
    run_reference_sql,
    collect_tuples,
)


@pytest.fixture
def run_with_a_crash(spark, odd_dir, tmp_path):
    """Return a function that streams a table through a job in three random micro-batches.

    It simulates a crash after the second batch is written but before it is committed, then restarts the job.
    """

    def run(make_job, table_name):
        source_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        batch_indices = np.array_split(
            np.random.default_rng(0).permutation(len(source_table)), 3
        )
        input_dir = tmp_path / f"{table_name}.parquet"
        job_dir = tmp_path / "job"
        input_dir.mkdir()

        def process_batches(*batch_ids):
            for batch_id in batch_ids:
                pq.write_table(
                    source_table.take(batch_indices[batch_id]),
                    input_dir / f"{batch_id}.parquet",
                )
            job = make_job(spark, str(job_dir))
            job.catch_up(
                stream_table(spark, str(tmp_path), table_name, files_per_batch=1)
            )
            return job

        with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
            process_batches(0, 1)
            for commit_file in (job_dir / "checkpoint" / "commits").glob("*1*"):
                commit_file.unlink()
            return process_batches(2)

    return run


@pytest.mark.parametrize(
    "job, statement",
    [
        (ProductFunnelJob, "stream_product_funnel"),
        (DailyActivityJob, "stream_daily_sessions"),
        (InteractionsJob, "stream_interactions"),
        (TrendingProductsJob, "stream_trending_products"),
    ],
)
def test_streaming_aggregates_match_reference_sql(
    run_with_a_crash, odd_dir, job, statement
):
    assert_same_rows(
        run_with_a_crash(job, "shop_events").read(),
        run_reference_sql(odd_dir, statement),
    )


def test_every_line_is_ingested_or_quarantined_exactly_once(run_with_a_crash, odd_dir):
    job = run_with_a_crash(IngestEventsJob, "event_lines")
    assert_same_rows(job.read(), run_reference_sql(odd_dir, "stream_ingest_events"))
    validated_lines = (
        run_reference_sql(odd_dir, "judged_lines")
        .select(["file_name", "line_no", "outcome"])
        .to_pylist()
    )
    rejected = sorted(
        tuple(line.values())
        for line in validated_lines
        if line["outcome"] != "accepted"
    )
    assert (
        collect_tuples(job.quarantine(), "file_name", "line_no", "reason") == rejected
    )


def test_cart_deduplication_emits_each_key_exactly_once(
    spark, run_with_a_crash, odd_dir
):
    carts = read_table(spark, odd_dir, "shop_events").filter("event_type = 'cart'")
    for deduplicated in (
        run_with_a_crash(DeduplicateCartsJob, "shop_events").read(),
        streams.stream_dedup_carts(spark, odd_dir),
    ):
        assert collect_tuples(deduplicated, *CART_KEY) == collect_tuples(
            carts.select(*CART_KEY).distinct()
        )
        assert set(collect_tuples(deduplicated)) <= set(
            collect_tuples(carts, *deduplicated.columns)
        )
