"""Purchase propensity model: predicts each user's probability of buying soon from their features."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.columns import named
from shelfrank.functions.times import SECONDS_PER_DAY, days_between
from shelfrank.operators import features, pricing
from shelfrank.operators.cleaning import clean_for_features
from shelfrank.operators.feedback import filter_to_catalogue, get_latest_event_time
from shelfrank.workspace import run_concurrently, materialize

# Long-tailed features, which are log-transformed before they are passed to the model.
_NUMERIC_FEATURES = (
    "views",
    "carts",
    "purchases",
    "distinct_products_viewed",
    "distinct_products_purchased",
    "cart_per_view",
    "average_price_viewed",
    days_between("last_date", "cutoff"),
    days_between("first_date", "last_date"),
)


def predict_purchase_propensity(
    events: DataFrame, horizon_days: int = 7, num_folds: int = 3, seed: int = 42
) -> DataFrame:
    """Return each user's ``purchased`` label and predicted ``probability`` for the last ``horizon_days`` of the log.

    All features, including relative prices, use only events up to the cutoff. Users are hashed into
    folds, and each fold is scored by a logistic regression trained on the remaining folds.
    """
    examples = materialize(build_labelled_users(events, horizon_days))
    with_folds = examples.withColumns(
        {
            "inputs": array_to_vector("inputs"),
            "fold": F.expr(f"pmod(xxhash64({seed}L, user_id), {num_folds})"),
        }
    )
    predictions = run_concurrently(
        events.sparkSession,
        *(partial(_score_fold, with_folds, fold) for fold in range(num_folds)),
    )
    return reduce(DataFrame.union, predictions)


def build_labelled_users(events: DataFrame, horizon_days: int) -> DataFrame:
    """Return (user_id, inputs, purchased) for users seen up to ``horizon_days`` before the end of the log."""
    cleaned_events = clean_for_features(events)
    catalogue = features.catalogue(cleaned_events)
    cutoff = F.timestamp_micros(
        F.unix_micros(get_latest_event_time(catalogue))
        - horizon_days * SECONDS_PER_DAY * 10**6
    )
    feature_events = cleaned_events.filter(F.col("event_time") <= cutoff)
    user_features = features.user_features(
        feature_events, pricing.compute_relative_prices(feature_events)
    ).withColumn("cutoff", cutoff)

    purchases = filter_to_catalogue(
        events.filter("event_type = 'purchase'").filter(F.col("event_time") > cutoff),
        catalogue,
    )
    buyers = purchases.groupBy("user_id").agg(*named(bought="count(*)"))
    feature_exprs = [
        *(f"log1p(greatest({feature}, 0D))" for feature in _NUMERIC_FEATURES),
        "coalesce(avg_relative_price_viewed, 0D)",
    ]
    labelled = user_features.join(buyers, "user_id", "left")
    return labelled.selectExpr(
        "user_id",
        f"array({', '.join(feature_exprs)}) AS inputs",
        "bought IS NOT NULL AS purchased",
    )


def _score_fold(examples: DataFrame, fold: int) -> DataFrame:
    holdout = examples.filter(f"fold = {fold}")
    train = examples.filter(f"fold != {fold}").withColumn(
        "label", F.expr("double(purchased)")
    )
    if train.isEmpty():
        return holdout.selectExpr("user_id", "purchased", "0.5D AS probability")
    estimator = LogisticRegression(
        featuresCol="inputs", family="binomial", regParam=0.01, maxIter=25, tol=1e-4
    )
    probability = vector_to_array("probability")[1].alias("probability")
    return (
        estimator.fit(train)
        .transform(holdout)
        .select("user_id", "purchased", probability)
    )
