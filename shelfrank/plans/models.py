"""Training, tuning, fold-in and evaluation for the ALS model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.promotion import ModelRegistry
from shelfrank.jobs.retraining import WarmStart
from shelfrank.jobs.serving import serve
from shelfrank.jobs.training import train
from shelfrank.operators import factorization, propensity, tuning
from shelfrank.operators.feedback import PAIR_KEY
from shelfrank.plans.shop import ShopDataset
from shelfrank.sources.feature_store import FeatureStore
from shelfrank.sources.model_store import ModelStore
from shelfrank.workspace import materialize


def train_from_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the delivered files and return the saved product features with their new unit vectors."""
    shop = ShopDataset(spark, data_dir)
    output_dir = shop.new_folder("model")
    train(spark, shop.delivery_as_files(), output_dir)
    products = FeatureStore(spark, output_dir).products
    vectors = ModelStore(spark, output_dir).read_vectors()
    products_with_vectors = products.join(vectors, "product_id", "left")
    return products_with_vectors.select(
        "product_id",
        "category_id",
        "views",
        "purchase_per_view",
        "relative_price",
        "norm_vector",
    )


def train_tuned_from_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the delivered files with a five-fold grid search over 48 parameter sets, and return the tuning report."""
    shop = ShopDataset(spark, data_dir)
    return train(
        spark, shop.delivery_as_files(), shop.new_folder("model"), tune=True
    ).report


def train_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the delivered files, then serve every request using only the saved artifacts."""
    shop = ShopDataset(spark, data_dir)
    model_dir = shop.new_folder("model")
    train(spark, shop.delivery_as_files(), model_dir)
    return serve(
        spark, model_dir, shop.requests, f"{shop.new_folder('answers')}/answers.parquet"
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a new model on the event log, and promote it if it outperforms the deployed model on the delivery."""
    shop = ShopDataset(spark, data_dir)
    return ModelRegistry(spark, shop.new_folder("models"), data_dir).retrain(
        shop.events, shop.delivered_events
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the interaction matrix into 80% training and 20% test data."""
    return factorization.holdout_split(_select_strengths(ShopDataset(spark, data_dir)))


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and product factors on the full interaction matrix, save them and read them back."""
    shop = ShopDataset(spark, data_dir)
    store = ModelStore(spark, shop.new_folder("model"))
    store.write_model(factorization.fit(materialize(_select_strengths(shop))))
    return store.read_model().stacked()


def als_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deployed model to a model store and read it back."""
    shop = ShopDataset(spark, data_dir)
    store = ModelStore(spark, shop.new_folder("model"))
    store.write_model(shop.model)
    return store.read_model().stacked()


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on 80% of the pairs and return predictions for the 20% holdout, with overall error metrics."""
    return factorization.holdout_predictions(ShopDataset(spark, data_dir).matrix)


def als_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 48 parameter sets on the interaction matrix, returning the error on each of five folds."""
    return tuning.cross_validate(ShopDataset(spark, data_dir).matrix)


def als_best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameter set with the lowest mean cross-validation error."""
    return (
        tuning.compare_settings(als_cross_validate(spark, data_dir))
        .filter("is_best")
        .drop("is_best")
    )


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each interaction pair whose user and product both have factors in the saved model."""
    shop = ShopDataset(spark, data_dir)
    return shop.model.predict(_select_strengths(shop))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's error metrics against the current interaction strengths."""
    shop = ShopDataset(spark, data_dir)
    return shop.model.errors(_select_strengths(shop))


def als_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start training from the saved product factors and return the loss after each iteration."""
    shop = ShopDataset(spark, data_dir)
    trainer = WarmStart(spark, shop.new_folder("retraining"))
    trainer.run(shop.matrix, shop.model.products)
    return trainer.losses()


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for users missing from the saved model, without retraining it."""
    shop = ShopDataset(spark, data_dir)
    return factorization.fold_in(shop.matrix, shop.model, "user_id")


def fold_in_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for new products so they can be recommended before the next training run."""
    shop = ShopDataset(spark, data_dir)
    return factorization.fold_in(shop.matrix, shop.model, "product_id")


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted purchase probability and actual outcome for the event log's last week."""
    return propensity.predict_purchase_propensity(ShopDataset(spark, data_dir).events)


def tune_feedback_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event weights and half-lives by how well their models rank the purchases in the delivery."""
    shop = ShopDataset(spark, data_dir)
    return tuning.tune_feedback(shop.events, shop.delivered_events)


def _select_strengths(shop: ShopDataset) -> DataFrame:
    return shop.matrix.select(*PAIR_KEY, "interaction")
