"""ML models that impute fields which producers stop sending."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    log2,
)

from moraine.model import CUSTOMERS, ITEMS, MONEY, ORDERS, PAYMENTS
from moraine.operators.joins import lookup_join
from moraine.operators.learning import fold, out_of_fold_predictions, build_ml_pipeline
from moraine.operators.silver import enrich_orders, repair_items, join_customer_address
from moraine.session import run_concurrently
from moraine.sources.folders import scratch_folder, stage
from moraine.sources.lakehouse import BronzeTables, Lakehouse

log = logging.getLogger(__name__)

# Bots pay a fraction of the normal price but normal freight, so both features are log-transformed.
_BURST_FEATURES = {
    "log_price": "coalesce(avg(log1p(abs(nullif(healed_price, 0)))), 0)",
    "is_unpriced": "count_if(healed_price != 0) = 0",
    "log_freight": "coalesce(avg(log1p(abs(nullif(freight_value, 0)))), 0)",
    "is_freightless": "count_if(freight_value != 0) = 0",
    "log_items": "ln(count(*))",
}

# Freight depends on the list price, but the recorded price is negated for refunds and discounted for bursts.
_FREIGHT_FEATURES = {
    "usual_price": "IF(is_burst, 0, amount)",
    "burst_price": "IF(is_burst, amount, 0)",
    "in_burst": "is_burst",
    "is_unpriced": "amount = 0",
}

# Items are down-weighted in training when their price or freight exceeds this multiple of the typical magnitude.
_OUTLIER_FACTOR = 16

_MAX_MONEY_LITERAL = "9999999999999999.99BD"


def burst_order_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Train a classifier to detect bot-burst orders without the burst flag, and score each order that has items.

    Scores are out-of-fold predictions from a logistic regression. Their area under the ROC curve is
    published as ``burst_model_quality``. A model trained on all orders is saved for
    :func:`score_bursts`.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    with scratch_folder(spark) as temp_dir:
        orders = stage(
            _build_order_features(lake.bronze()).select("*", fold("order_id", seed)),
            temp_dir,
        )
        scores_df, _ = run_concurrently(
            spark,
            [
                lambda: _publish_held_out_scores(lake, orders),
                lambda: _save_burst_model(lake, orders),
            ],
        )
    lake.commit()
    return scores_df


def score_bursts(lake: Lakehouse, bronze: BronzeTables) -> DataFrame:
    """Score orders with the model that :func:`burst_order_classifier` last saved in this lakehouse."""
    model_path = lake.note("burst model")
    if model_path is None:
        raise FileNotFoundError(f"no burst model has been trained in {lake.output_dir}")
    model = PipelineModel.load(f"{lake.output_dir}/{model_path}")
    return model.transform(_build_order_features(bronze)).select(
        "order_id", _burst_probability().alias("score")
    )


def _build_order_features(bronze: BronzeTables) -> DataFrame:
    feature_cols = (expr(sql).alias(name) for name, sql in _BURST_FEATURES.items())
    basket_features_df = (
        repair_items(bronze[ITEMS])
        .groupBy("order_id")
        .agg(bool_or("is_burst").cast("double").alias("label"), *feature_cols)
    )
    orders = enrich_orders(
        {entity: bronze[entity] for entity in (ORDERS, CUSTOMERS, PAYMENTS)}
    )
    return orders.select("order_id", "customer_state", "payment_type").join(
        basket_features_df, "order_id"
    )


def _fit_burst_model(orders: DataFrame) -> PipelineModel | None:
    if orders.isEmpty():
        return None
    estimator = LogisticRegression(
        family="binomial", regParam=0.002, maxIter=15, tol=1e-4
    )
    model = build_ml_pipeline(
        estimator, _BURST_FEATURES, ["customer_state", "payment_type"]
    ).fit(orders)
    # Clear the training summary. It references the session, which Spark 4.1 cannot serialize for tasks once any
    # job in that session has used an Observation.
    model.stages[-1]._java_obj.setSummary(orders.sparkSession._jvm.scala.Option.empty())
    return model


def _burst_probability() -> Column:
    # Round for reproducibility: the trailing digits depend on task completion order.
    return F.round(vector_to_array(col("probability"))[1], 6)


def _save_burst_model(lake: Lakehouse, orders: DataFrame) -> None:
    model = _fit_burst_model(orders)
    if model is not None:
        model_path = f"burst_model/{uuid.uuid4().hex}"
        model.save(f"{lake.output_dir}/{model_path}")
        lake.set_note("burst model", model_path)


def _publish_held_out_scores(lake: Lakehouse, orders: DataFrame) -> DataFrame:
    predictions_df = out_of_fold_predictions(
        orders, _fit_burst_model, _burst_probability()
    )
    scores_df = lake.replace(
        "burst_order_scores",
        predictions_df.selectExpr(
            "order_id", "label = 1 AS is_burst_event", "estimate AS score"
        ),
    )
    order_count, burst_count = scores_df.agg(
        count("*"), count_if("is_burst_event")
    ).first()
    roc_auc = None
    if 0 < burst_count < order_count:
        labelled_df = scores_df.selectExpr(
            "score", "CAST(is_burst_event AS double) AS label"
        )
        roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            labelled_df
        )
    log.info(
        "held-out area under ROC over %d orders, %d of them bursts: %s",
        order_count,
        burst_count,
        roc_auc,
    )
    metrics = {
        "orders": lit(order_count).cast("bigint"),
        "burst_orders": lit(burst_count).cast("bigint"),
        "area_under_roc": lit(roc_auc).cast("double"),
    }
    lake.replace(
        "burst_model_quality", lake.spark.range(1).withColumns(metrics).drop("id")
    )
    return scores_df


def freight_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Predict each item's freight from its price and destination, and impute missing values.

    Estimates are out-of-fold predictions from a linear regression, so comparing them with the known freight
    values gives an out-of-sample error. The mean absolute error is published as ``freight_model_quality``.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    estimate_sql = (
        f"coalesce(try_cast(greatest(estimate, 0) AS {MONEY}), {_MAX_MONEY_LITERAL})"
    )
    with scratch_folder(spark) as temp_dir:
        features_df = _build_item_features(lake.bronze([ORDERS, CUSTOMERS, ITEMS]))
        items = stage(features_df.select("*", fold("order_item_id", seed)), temp_dir)
        predictions_df = out_of_fold_predictions(
            items, _fit_freight_model, col("prediction")
        ).selectExpr(
            "order_item_id",
            "freight_value",
            "freight_value IS NULL AS is_imputed",
            f"{estimate_sql} AS predicted_freight",
            f"coalesce(freight_value, {estimate_sql}) AS filled_freight",
        )
        imputed_df = lake.replace("filled_freight", predictions_df)
    metrics_df = imputed_df.selectExpr(
        "count(freight_value) AS items",
        "avg(abs(freight_value - predicted_freight)) AS mean_absolute_error",
    )
    log.info(
        "held-out freight error: %s",
        lake.publish("freight_model_quality", metrics_df).first().asDict(),
    )
    return imputed_df


def _build_item_features(bronze: BronzeTables) -> DataFrame:
    states_df = join_customer_address(bronze[ORDERS], bronze[CUSTOMERS]).select(
        "order_id", "customer_state"
    )
    items = repair_items(bronze[ITEMS]).selectExpr(
        "*", "coalesce(abs(CAST(healed_price AS double)), 0) AS amount"
    )
    feature_cols = (expr(sql).alias(name) for name, sql in _FREIGHT_FEATURES.items())
    enriched_df = lookup_join(
        items, states_df, ["order_id"], "left", salt_by="order_item_id"
    )
    return enriched_df.select(
        "order_item_id", "freight_value", "amount", "customer_state", *feature_cols
    )


def _fit_freight_model(items: DataFrame) -> PipelineModel | None:
    """Fit a weighted least squares model on all items with known freight.

    An item's influence on the fit grows with the square of its magnitude. Above the outlier threshold its weight
    decays with the fourth power, so the more extreme a mistyped amount is, the less it affects the model.
    """
    train_df = items.filter("freight_value IS NOT NULL").selectExpr(
        "*",
        "CAST(freight_value AS double) AS label",
        "1 + greatest(amount, abs(freight_value)) AS size",
    )
    # Averaging integers does not depend on summation order, so the result is deterministic.
    mean_log2_size = train_df.agg(avg(floor(log2("size")))).first()[0]
    if mean_log2_size is None:
        return None
    weight = least(lit(1.0), _OUTLIER_FACTOR * 2**mean_log2_size / col("size")) ** 4
    estimator = LinearRegression(solver="normal", regParam=0.01, weightCol="weight")
    return build_ml_pipeline(estimator, _FREIGHT_FEATURES, ["customer_state"]).fit(
        train_df.withColumn("weight", weight)
    )
