"""Predict order cancellation risk with logistic regression."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.dates import written_date
from changemill.operators.joins import lookup_join
from changemill.sources.scratch import materialize

# Smoothing strength: at this many orders, a customer's own cancellation rate has the same weight as the base rate.
_PRIOR_ORDERS = 10

_FEATURE_COLUMNS = ("log_amount", "log_odds", "hour")
_HOURS_PER_DAY = 24


def predict_cancellation_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders before the cutoff and return the ``cancelled`` label and predicted ``risk`` for the rest.

    The features are the order amount, the order hour and the customer's historical cancellation rate. They
    are bucketed so that training orders can be aggregated into counts per combination. The optimizer thus
    iterates over a table whose size doesn't depend on the number of orders.
    """
    labelled = orders.withColumns(
        {
            "cancelled": F.col("status") == "cancelled",
            "is_past": written_date("created_at") < cutoff,
        }
    )
    train_orders = labelled.filter("is_past")
    test_orders = labelled.filter("NOT is_past")
    order_count, cancelled_count = train_orders.agg(
        F.count("*"), F.count_if("cancelled")
    ).first()
    base_rate = (cancelled_count + 1) / (order_count + 2)
    if cancelled_count in (0, order_count):
        return test_orders.select("id", "cancelled", F.lit(base_rate).alias("risk"))

    customer_stats = train_orders.groupBy("customer_id").agg(
        F.count("*").alias("placed"), F.count_if("cancelled").alias("lost")
    )
    feature_groups = _with_features(train_orders, customer_stats, base_rate).groupBy(
        *_FEATURE_COLUMNS, F.col("cancelled").cast("double").alias("label")
    )
    training = materialize(feature_groups.count(), "cancellations").withColumn(
        "features", _feature_vector()
    )
    model = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=25, tol=1e-4
    ).fit(training)
    return _with_features(test_orders, customer_stats, base_rate).select(
        "id", "cancelled", _risk_score(model).alias("risk")
    )


def _with_features(
    orders: DataFrame, customer_stats: DataFrame, base_rate: float
) -> DataFrame:
    # Leave-one-out encoding: exclude each training order from its customer's counts to avoid target leakage.
    other_orders = F.zeroifnull("placed") - F.col("is_past").cast("int")
    other_cancellations = F.zeroifnull("lost") - (
        F.col("is_past") & F.col("cancelled")
    ).cast("int")
    rate = (other_cancellations + _PRIOR_ORDERS * base_rate) / (
        other_orders + _PRIOR_ORDERS
    )
    return lookup_join(orders, customer_stats, ["customer_id"]).withColumns(
        {
            "log_amount": F.rint(10 * F.log1p(F.greatest("total_amount", F.lit(0))))
            / 10,
            "log_odds": F.rint(10 * F.log(rate / (1 - rate))) / 10,
            "hour": F.substring("created_at", 12, 2).try_cast("int"),
        }
    )


def _numeric_features() -> list[Column]:
    is_free = F.col("log_amount") == 0
    return [F.col("log_amount"), F.col("log_odds"), is_free.cast("double")]


def _feature_vector() -> Column:
    """Build the feature vector: the one-hot encoded hour of day, followed by the numeric features."""
    hours = F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1))
    hour_one_hot = F.transform(
        hours, lambda hour: hour.eqNullSafe(F.col("hour")).cast("double")
    )
    return array_to_vector(F.concat(hour_one_hot, F.array(*_numeric_features())))


def _risk_score(model: LogisticRegressionModel) -> Column:
    """Convert the fitted model to a column expression, so scoring needs no feature vectors or model serialization."""
    weights = model.coefficients.toArray()
    log_odds = model.intercept + F.zeroifnull(
        F.get(F.lit(weights[:_HOURS_PER_DAY]), "hour")
    )
    for feature, weight in zip(
        _numeric_features(), weights[_HOURS_PER_DAY:].tolist(), strict=True
    ):
        log_odds += weight * feature
    return 1 / (1 + F.exp(-log_odds))
