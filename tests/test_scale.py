"""Check scalability properties of physical plans that results on small datasets cannot reveal."""

import gzip
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shelfrank.jobs.event_log import find_new_events
from shelfrank.jobs.features import LogFeatures
from shelfrank.jobs.refresh import InteractionTable
from shelfrank.operators import coviews, joins, ordering, popularity, ranking
from shelfrank.plans.listing import all_queries
from shelfrank.plans.shop import ShopDataset
from tests.support import (
    assert_same_rows,
    configured,
    event,
    make_event_table,
    run_reference_sql,
    collect_tuples,
)

# Make Spark plan and partition small tables as it would very large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_two_aggregations(spark, skewed, plan_of, how):
    with configured(spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "40"}):
        lookup = skewed.filter("key % 2 = 0").groupBy("key").count()
        totals = (
            joins.join_skewed(skewed, lookup, "key", how)
            .groupBy("key")
            .agg(F.sum("id"))
        )
        assert_same_rows(
            totals, skewed.join(lookup, "key", how).groupBy("key").agg(F.sum("id"))
        )
        assert "skew=true" in plan_of(totals)


def test_large_group_is_ranked_across_range_partitions(spark, skewed):
    with configured(spark, LARGE_SCALE_CONF):
        ranked = ordering.rank_large_groups(
            skewed, "key", [F.expr("id % 7").desc(), "id"]
        )
        assert_same_rows(
            ranked, ordering.rank_small_groups(skewed, ["key"], "id % 7 DESC, id")
        )


def test_top_k_limit_is_applied_before_shuffle(skewed, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(ordering.top_k_per_group(skewed, ["key"], "id", 10)),
    )


def test_serving_works_without_broadcast_joins(spark, odd_dir, monkeypatch, plan_of):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with configured(spark, LARGE_SCALE_CONF):
        recommendations = all_queries()["recommend_for_users"](spark, odd_dir)
        assert_same_rows(
            recommendations, run_reference_sql(odd_dir, "recommend_for_users")
        )
        assert "Broadcast" not in plan_of(recommendations)


@pytest.mark.parametrize(
    "query", ["typed_events", "smooth_product_rates", "user_features", "als_predict"]
)
def test_relational_queries_avoid_python_udfs_and_non_equi_joins(
    spark, odd_dir, plan_of, query
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        plan_of(all_queries()[query](spark, odd_dir)),
    )


def test_interaction_matrix_uses_predicate_pushdown_and_column_pruning(
    spark, odd_dir, plan_of
):
    plan = plan_of(all_queries()["interaction_matrix"](spark, odd_dir))
    assert "EqualTo(event_type,cart)" in plan
    assert not re.search("ReadSchema: .*(brand|price|category)", plan)


def test_filters_do_not_duplicate_line_parsing(spark, odd_dir, plan_of):
    typed_events = all_queries()["typed_events"](spark, odd_dir).filter(
        "price > 0 AND user_id > 0"
    )
    assert plan_of(typed_events).count("split(line") == 1


def test_user_semi_join_pushes_not_null_filter_to_scan(spark, odd_dir, plan_of):
    shop = ShopDataset(spark, odd_dir)
    plan = plan_of(joins.semi_join(shop.events, shop.requests, "user_id"))
    assert re.search(
        r"PushedFilters: \[IsNotNull\(user_id\)\]\nReadSchema: struct<event_time", plan
    )


def test_running_aggregates_carry_across_range_partitions(spark, skewed):
    df = skewed.selectExpr(
        "nullif(key, 1) AS key",
        "id DIV 9 AS at",
        "nullif(id % 5, 0) AS total",
        "id % 997 AS best",
    )
    window = "OVER (PARTITION BY key ORDER BY at)"
    with configured(spark, LARGE_SCALE_CONF):
        expected = df.selectExpr(
            "key", "at", f"sum(total) {window} AS total", f"max(best) {window} AS best"
        )
        assert_same_rows(
            ordering.with_running_aggregates(
                df, ["key"], ["at"], total="sum", best="max"
            ),
            expected,
        )


@pytest.mark.parametrize("crawls", [3, 30])
def test_full_catalogue_visits_are_counted_without_enumerating_pairs(spark, crawls):
    # Enumerating pairs would produce ten billion rows for each visit of 100,000 products.
    views = spark.range(crawls * 100_000).selectExpr(
        "'view' AS event_type",
        f"id % {crawls} AS user_id",
        "'crawl' AS user_session",
        f"id DIV {crawls} AS product_id",
    )
    summary = coviews.top_coviewed_products(views, k=2).selectExpr(
        "count(*)", "min(visits)", "max(product_id)"
    )
    assert tuple(summary.first()) == (200_000, crawls, 2)


def count_shuffles_with_column(column, plan):
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))


@pytest.mark.parametrize("query", ["recommend_for_users", "score_weight_comparison"])
def test_candidates_are_shuffled_once_across_per_user_steps(
    spark, odd_dir, plan_of, query
):
    with configured(spark, LARGE_SCALE_CONF):
        actual = all_queries()[query](spark, odd_dir)
        assert count_shuffles_with_column("rating", plan_of(actual)) == 1
        assert_same_rows(actual, run_reference_sql(odd_dir, query))


def test_unused_candidates_are_filtered_before_blending(spark, sample_dir, monkeypatch):
    shop = ShopDataset(spark, sample_dir)
    captured_args = []
    original_blend = ranking.blend
    monkeypatch.setattr(
        ranking,
        "blend",
        lambda *args: captured_args.extend(args) or original_blend(*args),
    )
    shop.recommender().in_context(shop.requests)
    pairs, similar_lists, user_lists, _ = captured_args
    scored_pairs, eligible_pairs = (
        set(collect_tuples(df, "user_id", "product_id"))
        for df in (user_lists, pairs.join(similar_lists, "anchor_id"))
    )
    assert scored_pairs and scored_pairs <= eligible_pairs


def test_broadcastable_signals_are_not_shuffled_with_candidates(
    spark, odd_dir, plan_of
):
    with configured(spark, LARGE_SCALE_CONF):
        plan = plan_of(all_queries()["recommend_for_users"](spark, odd_dir))
    assert (
        count_shuffles_with_column("rating", plan) == 1
        and count_shuffles_with_column("purchase_per_view", plan) == 0
    )


def test_recommendations_are_exported_as_compressed_csv(spark, odd_dir):
    recommendations = all_queries()["write_recommendations"](spark, odd_dir)
    compressed = [
        Path(urlparse(uri).path).read_bytes() for uri in recommendations.inputFiles()
    ]
    decompressed = list(map(gzip.decompress, compressed))
    assert all(content.startswith(b"request_id,") for content in decompressed)
    assert (
        sum(content.count(b"\n") - 1 for content in decompressed)
        == recommendations.count()
    )
    assert 2 * sum(map(len, compressed)) < sum(map(len, decompressed))


def test_stored_interactions_are_not_shuffled_for_large_catalogue_join(
    spark, odd_dir, tmp_path, plan_of
):
    shop = ShopDataset(spark, odd_dir)
    interactions = InteractionTable(spark, str(tmp_path))
    interactions.apply(shop.events, "log")
    with configured(spark, LARGE_SCALE_CONF):
        matrix = interactions.read(shop.catalogue)
        assert count_shuffles_with_column("user_id", plan_of(matrix)) == 0
        assert_same_rows(matrix, run_reference_sql(odd_dir, "interaction_matrix"))


def test_events_newer_than_log_skip_deduplication_join(spark, monkeypatch):
    join_input_counts = []

    def join_spy(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return joins.join_skewed(df, *args, **kwargs)

    monkeypatch.setattr("shelfrank.jobs.event_log.join_skewed", join_spy)
    existing = [event(2), event(None)]
    new = [event(1), event(None, user=2), event(3), event(3)]
    assert_same_rows(
        find_new_events(
            make_event_table(spark, existing + new), make_event_table(spark, existing)
        ),
        make_event_table(spark, new),
    )
    assert join_input_counts == [4]


@pytest.mark.parametrize(
    "excess", [0, 1], ids=["catalogue fits a broadcast", "it does not"]
)
def test_feature_tables_reuse_partitioning_for_catalogue_join(
    spark, odd_dir, monkeypatch, plan_of, excess
):
    features = LogFeatures(ShopDataset(spark, odd_dir).events)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", features.products.count() - excess)
    with configured(spark, LARGE_SCALE_CONF):
        assert (
            count_shuffles_with_column("user_id", plan_of(features.interactions)) == 1
        )
        assert (
            count_shuffles_with_column("user_id", plan_of(features.users)) == 2 + excess
        )
        assert_same_rows(
            features.interactions, run_reference_sql(odd_dir, "interaction_matrix")
        )
        assert_same_rows(features.users, run_reference_sql(odd_dir, "user_features"))


def test_distinct_visits_are_counted_only_for_top_k_candidates(spark, monkeypatch):
    sessions = {
        1: "ab",
        2: "aaaaab",
        3: "abcd",
        4: "abc",
        5: "a",
        6: "abcdefg",
        7: "aaab",
    }
    counted_products = []

    def lookup_spy(df, products, column):
        counted_products.extend(
            product for (product,) in collect_tuples(products, column)
        )
        return joins.few_listed(df, products, column)

    monkeypatch.setattr(popularity, "few_listed", lookup_spy)
    events = make_event_table(
        spark,
        [
            event(product=product, session=name)
            for product, names in sessions.items()
            for name in names
        ],
    )
    popular = popularity.get_popular_products(
        events, events.filter("product_id != 6"), k=3
    )
    assert collect_tuples(popular, "rank", "product_id", "unique_combinations") == [
        (1, 3, 4),
        (2, 4, 3),
        (3, 1, 2),
    ]
    assert sorted(counted_products) == [1, 2, 3, 4, 7]


def test_filtering_to_requested_users_does_not_shuffle_event_log(
    spark, odd_dir, plan_of
):
    shop = ShopDataset(spark, odd_dir)
    with configured(spark, LARGE_SCALE_CONF):
        user_events = LogFeatures(shop.events).of_users(shop.requests).cleaned
        assert count_shuffles_with_column("event_type", plan_of(user_events)) == 0
        assert_same_rows(
            user_events, joins.semi_join(shop.cleaned, shop.requests, "user_id")
        )


def test_filtering_to_requested_users_does_not_shuffle_model_factors(
    spark, odd_dir, plan_of
):
    shop = ShopDataset(spark, odd_dir)
    with configured(spark, LARGE_SCALE_CONF):
        assert (
            count_shuffles_with_column(
                "features", plan_of(shop.recommender().for_users(shop.requests))
            )
            == 0
        )
