"""Predict from a session's first lookup whether it will end in a purchase."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    get,
    lit,
    lower,
    transform,
    unwrap_udt,
)

from tagtrail.functions.event_types import PURCHASE
from tagtrail.functions.literals import typed_literal
from tagtrail.functions.tags import tag_set
from tagtrail.functions.times import timestamp_literal, shift_timestamp
from tagtrail.models import logistic
from tagtrail.operators.enrichment import attach_tags
from tagtrail.operators.events import (
    filter_by_type,
    rekey_by_product,
    with_metadata_fields,
    with_session_id,
)
from tagtrail.operators.ordered import first_per_group
from tagtrail.operators.timeline import Timeline
from tagtrail.sources.schemas import EVENT_ORDER
from tagtrail.sources.scratch import materialize

# L2 penalty, expressed in sessions. A tag needs many times this number before its shrinkage becomes negligible.
PRIOR_SESSIONS = 30
UNLIMITED = 2**31 - 1
# Up to this many weights, a gradient is no larger than a task status update, so sending many to the driver is cheap.
SMALL_MODEL_MAX_WEIGHTS = 1024


def label_sessions(
    events: DataFrame, products: Timeline, horizon: timedelta
) -> DataFrame:
    """Return each session's first enriched lookup, labelled with whether a purchase followed within ``horizon``."""
    lookups = with_metadata_fields(
        rekey_by_product(events, ["session_id", "metadata"]), ["channel"]
    )
    tagged = attach_tags(
        lookups.select(*EVENT_ORDER, "product_id", "session_id", "channel"), products
    )
    first_lookups = first_per_group(
        tagged.filter(col("session_id") != ""), ["session_id"], EVENT_ORDER
    )
    first_lookups = first_lookups.select(
        "session_id", col("record_ts").alias("first_ts"), "channel", "tags"
    )
    first_lookups = materialize(first_lookups, "first-lookups")
    converted_sessions = (
        with_session_id(filter_by_type(events, PURCHASE))
        .join(first_lookups, "session_id")
        .filter(
            col("record_ts").between(
                col("first_ts"), shift_timestamp("first_ts", horizon)
            )
        )
        .select("session_id", lit(True).alias("purchased"))
        .distinct()
    )
    return first_lookups.join(converted_sessions, "session_id", "left").fillna(
        False, ["purchased"]
    )


def predict_purchases(
    sessions: DataFrame, cutoff: datetime, horizon: timedelta, tolerance: float = 1e-6
) -> DataFrame:
    """Predict the purchase ``probability`` of labelled sessions that start at or after ``cutoff``.

    A logistic regression is trained on the sessions whose outcome was known by the cutoff, with one weight per
    channel and tag. Training runs until it converges to within ``tolerance``.
    """
    channel = concat(lit("channel="), lower(coalesce("channel", lit(""))))
    tags = transform(tag_set(), lambda tag: concat(lit("tag="), tag))
    sessions = materialize(
        sessions.withColumn("tokens", array_append(tags, channel)).drop("tags"),
        "sessions",
    )
    training = sessions.filter(col("first_ts") < timestamp_literal(cutoff - horizon))
    holdout = sessions.filter(col("first_ts") >= timestamp_literal(cutoff))

    num_examples, num_purchases = training.agg(
        count("*"), count_if("purchased")
    ).first()
    if 0 < num_purchases < num_examples:
        encoder = CountVectorizer(
            inputCol="tokens", outputCol="features", vocabSize=UNLIMITED, binary=True
        )
        encoder = encoder.fit(training)
        encoded = encoder.transform(training).withColumn(
            "label", col("purchased").cast("double")
        )
        intercept, weights = _fit(encoded, num_examples, tolerance)
        holdout = encoder.transform(holdout)
        probability = _predict_probability(intercept, weights)
    else:
        probability = lit((num_purchases + 1) / (num_examples + 2))
    return holdout.select(
        "session_id", "first_ts", "purchased", probability.alias("probability")
    )


def _fit(
    encoded: DataFrame, num_examples: int, tolerance: float
) -> tuple[float, list[float]]:
    """Fit the intercept and weights. Both solvers minimise the same loss, but MLlib's takes many more passes."""
    num_features = encoded.schema["features"].metadata["ml_attr"]["num_attrs"]
    if num_features > SMALL_MODEL_MAX_WEIGHTS:
        examples = materialize(
            encoded.select("label", _active_feature_indices().alias("present")),
            "examples",
        )
        return logistic.fit(examples, num_features, PRIOR_SESSIONS, tolerance)
    penalty = PRIOR_SESSIONS / num_examples
    model = LogisticRegression(
        regParam=penalty, standardization=False, tol=tolerance, maxIter=UNLIMITED
    ).fit(encoded)
    return model.intercept, model.coefficients.toArray().tolist()


def _active_feature_indices() -> Column:
    return unwrap_udt("features")["indices"]


def _predict_probability(intercept: float, weights: list[float]) -> Column:
    """Build a column expression that evaluates the model on binary features.

    ``model.transform`` would ship the training summary to the tasks, and with it the Spark session, which
    cannot be serialized once any query has observed metrics in it.
    """
    weight_array = typed_literal(weights, "array<double>")
    log_odds = aggregate(
        _active_feature_indices(),
        lit(intercept),
        lambda acc, index: acc + get(weight_array, index),
    )
    return 1 / (1 + exp(-log_odds))
