"""Idempotency tests for ingestion, merge and refresh: reruns and retries must match a single successful run."""

import pyarrow.parquet as pq

from shelfrank.jobs.event_log import EventLog
from shelfrank.jobs.ingestion import FileIngestor
from shelfrank.jobs.refresh import (
    IncrementalTables,
    InteractionTable,
    ProductFeatureTable,
)
from shelfrank.operators import features, feedback
from shelfrank.operators.cleaning import clean_events
from tests.support import (
    assert_same_rows,
    day,
    event,
    make_event_table,
    stopped_before_writing,
    table,
    collect_tuples,
)


def test_file_is_ingested_exactly_once_after_failure(spark, tmp_path):
    # Synthetic lines: one valid and one truncated.
    valid_line = "2024-01-01 23:30:00-01:00,view,1,1,,,1,1,s"
    truncated_line = "2024-01-01,view"
    first_file = [
        ("a.csv", valid_line),
        ("a.csv", valid_line),
        ("a.csv", truncated_line),
    ]
    second_file = [("b.csv", valid_line)]
    ingestor = FileIngestor(spark, str(tmp_path))
    with stopped_before_writing("report"):
        ingestor.load(table(spark, first_file, "file_name string, line string"))
    for _ in range(2):
        ingestor.load(
            table(spark, first_file + second_file, "file_name string, line string")
        )

    assert collect_tuples(ingestor.report()) == [
        ("a.csv", "accepted", 2),
        ("a.csv", "field_count", 1),
        ("b.csv", "accepted", 1),
    ]
    assert collect_tuples(ingestor.quarantine(), "file_name", "line", "reason") == [
        ("a.csv", truncated_line, "field_count")
    ]
    assert collect_tuples(ingestor.events(), "day") == [(day(1).date(),)] * 3
    assert list(tmp_path.glob("lines/*/table=events/day=2024-01-02/*.parquet"))


def test_merge_skips_redelivered_events_and_is_idempotent(spark, tmp_path):
    existing_events = [event(0), event(0), event(1, user=None), event(None)]
    new_events = [
        event(0, session="S"),
        event(0, session="S"),
        event(None, price=None),
        event(-400),
        event(2),
    ]
    batch_df = make_event_table(spark, existing_events[1:] + new_events)
    log = EventLog(spark, str(tmp_path / "log"))
    log.append(make_event_table(spark, existing_events))
    with stopped_before_writing("log"):
        log.merge(batch_df)

    days = [day(-400).date(), day(0).date(), day(1).date(), day(2).date(), None]
    expected_counts = [
        (0, 0, 1, 1),
        (2, 1, 2, 4),
        (1, 1, 0, 1),
        (0, 0, 1, 1),
        (1, 1, 1, 2),
    ]
    assert collect_tuples(log.merge(batch_df)) == [
        (date, *counts) for date, counts in zip(days, expected_counts)
    ]
    assert collect_tuples(log.merge(batch_df), "inserted_rows") == [(0,)] * 5
    assert_same_rows(
        log.read().drop("day"), make_event_table(spark, existing_events + new_events)
    )


DELIVERIES = [
    [
        event(5, "cart", product=1, price=9),
        event(None, "cart", product=1, session=None),
        event(5, product=2, category=None),
        event(5, product=3),
        event(6, "purchase", product=4, user=2),
    ],
    [
        event(2, "cart", product=1, price=4),
        event(3, "cart", product=1, session=None),
        event(1, product=2, category=8, user=None),
        event(1, product=3, category=None),
        event(40_000, product=5, category=None),
    ],
    [
        event(90, "cart", product=1),
        event(30, product=6, user=3),
        event(4, "wishlist", product=4),
        event(7, None),
    ],
]


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path):
    tables = IncrementalTables(spark, str(tmp_path))
    for batch_index, rows in enumerate(DELIVERIES):
        batch_df = make_event_table(spark, rows)
        if batch_index == 1:
            with stopped_before_writing("features", "cart_times"):
                tables.take_delivery(batch_df)
        tables.take_delivery(batch_df)
        for target_table in (tables.products, tables.pairs):
            target_table.apply(batch_df, tables.log.changes()[-1])

        all_events_df = clean_events(
            make_event_table(spark, sum(DELIVERIES[: batch_index + 1], []))
        )
        assert_same_rows(
            tables.products.read(),
            features.compute_product_features(features.aggregate_events(all_events_df)),
        )
        assert_same_rows(
            tables.interactions(),
            feedback.interaction_matrix(
                all_events_df, features.catalogue(all_events_df)
            ),
        )


def test_single_key_batch_does_not_read_other_buckets(spark, tmp_path):
    target_tables = ProductFeatureTable(
        spark, f"{tmp_path}/products"
    ), InteractionTable(spark, f"{tmp_path}/pairs")
    initial_events = [
        event(1, event_type, product=n, user=n)
        for n in range(60)
        for event_type in ("view", "cart")
    ]
    for target_table in target_tables:
        target_table.apply(make_event_table(spark, initial_events), "log")
    unrelated_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if 7 not in pq.read_table(path)["product_id"].to_pylist()
    ]
    for path in unrelated_files:
        path.write_text("made unreadable for this test")
    for target_table in target_tables:
        target_table.apply(
            make_event_table(
                spark,
                [
                    event(0, event_type, product=7, user=7)
                    for event_type in ("view", "cart")
                ],
            ),
            "one key",
        )
    assert len(unrelated_files) >= 30 and collect_tuples(
        target_tables[0].changed_by("one key"), "product_id", "views", "carts"
    ) == [(7, 2, 1)]
