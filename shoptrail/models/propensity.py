"""Predict, one minute into a session, whether it will result in a purchase."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from shoptrail.functions.times import SECOND
from shoptrail.operators.sessions import (
    SESSION_KEY_COLUMNS,
    enrich_sessions,
    summarize_sessions,
)
from shoptrail.operators.skew import fits_broadcast, lookup_join, add_running_aggregates
from shoptrail.sources import files
from shoptrail.sources.scratch import materialize

_CATEGORICAL_FEATURES = (
    "acquisition_channel",
    "device_category",
    "operating_system",
    "browser",
    "country",
)

# Event predicates by signal name. The first matching timestamp is recorded for each session.
_SIGNALS = {
    "start": "true",
    "returning": "ga_session_number > 1",
    "engaged": "session_engaged = 1",
    "scroll": "event_name = 'scroll'",
    "search": "event_name = 'view_search_results'",
    "product_view": "event_name = 'view_item'",
    "cart": "event_name = 'add_to_cart'",
    "cart_view": "event_name = 'view_cart'",
    "checkout": "event_name = 'begin_checkout'",
    "purchase": "event_name = 'purchase'",
}

# Binary features indicating whether a signal occurred before the decision time.
_EARLY_SESSION_FEATURES = {
    f"opening_{signal}": signal
    for signal in _SIGNALS
    if signal not in ("start", "purchase")
}

# Features counting the user's sessions in which a signal had occurred as of the current session's start.
_HISTORY_FEATURES = {
    "past_sessions": "start",
    "past_cart_sessions": "cart",
    "past_purchase_sessions": "purchase",
}


def build_examples(events: DataFrame, decision_seconds: int = 60) -> DataFrame:
    """Return the features and `has_purchase` label of each session with no purchase before its decision time.

    Events are aggregated in one pass to the first timestamp of each signal per session. Features only check whether
    that timestamp precedes the decision time, which prevents data leakage, even from overlapping sessions.
    """
    first_timestamps = (
        expr(f"min(if({predicate}, unix_micros(event_ts), NULL)) AS {name}_at")
        for name, predicate in _SIGNALS.items()
    )
    sessions = enrich_sessions(summarize_sessions(events, *first_timestamps))

    def is_before_decision(signal: str) -> Column:
        return expr(f"({signal}_at < start_at + {decision_seconds * SECOND}) IS TRUE")

    early_features = (
        is_before_decision(signal).cast("long").alias(name)
        for name, signal in _EARLY_SESSION_FEATURES.items()
    )
    example = struct(
        "session_date", "has_purchase", *_CATEGORICAL_FEATURES, *early_features
    )
    # Each user's timeline has one row per session and history signal. Session-start rows sort first on
    # timestamp ties and hold the session's example.
    signal_events = (
        sessions.select(
            "*",
            posexplode(
                array(*(f"{name}_at" for name in _HISTORY_FEATURES.values()))
            ).alias("kind", "at"),
        )
        .filter("at IS NOT NULL")
        .withColumn(
            "example",
            when((col("kind") == 0) & ~is_before_decision("purchase"), example),
        )
    )
    timeline = add_running_aggregates(
        signal_events.select(*SESSION_KEY_COLUMNS, "at", "kind", "example"),
        ["user_pseudo_id"],
        ["at", "kind", "session_key"],
        sums={
            name: (col("kind") == kind).cast("int")
            for kind, name in enumerate(_HISTORY_FEATURES)
        },
    )
    return timeline.filter("example IS NOT NULL").select(
        "session_key", "example.*", *_HISTORY_FEATURES
    )


def split_examples(
    examples: DataFrame, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    """Split the examples into a training set (before `holdout_start`) and a holdout set (on or after it)."""
    is_holdout = col("session_date") >= holdout_start
    return examples.filter(~is_holdout), examples.filter(is_holdout)


def _numeric_features() -> dict[str, Column]:
    # n / (n + 1) saturates, so extreme counts from bots have about the same effect as those of a frequent visitor.
    return {name: col(name) for name in _EARLY_SESSION_FEATURES} | {
        name: expr(f"{name} / ({name} + 1)") for name in _HISTORY_FEATURES
    }


def _categorical_token(trait: str) -> Column:
    return concat_ws("=", lit(trait), trait)


@dataclass(frozen=True)
class PropensityModel:
    """Logistic regression on early-session features, user history and one-hot encoded categories seen in training.

    `base_rate` is the purchase rate in the training set. If that set contains only one class, the model has no
    weights and always predicts the base rate.
    """

    base_rate: float
    trait_values: Sequence[str] = ()
    weights: Sequence[float] = ()
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, training_df: DataFrame, prior_strength: float = 4.0
    ) -> "PropensityModel":
        """Fit on the output of `build_examples`. The total L2 penalty is fixed, so its effect shrinks with more data.

        Identical examples are aggregated into one weighted row, so the cost per iteration barely grows with the data.
        Categorical values are encoded as a sparse vector, and regularisation keeps the weights of rare ones small.
        """
        weighted_df = materialize(
            training_df.groupBy(
                "has_purchase",
                *_CATEGORICAL_FEATURES,
                *_EARLY_SESSION_FEATURES,
                *_HISTORY_FEATURES,
            ).count()
        )
        num_examples, base_rate = weighted_df.selectExpr(
            "sum(count)", "zeroifnull(sum(count * has_purchase) / sum(count))"
        ).first()
        if base_rate in (0, 1):
            return cls(base_rate)
        weighted_df = weighted_df.withColumns(
            _numeric_features()
            | {"traits": array(*map(_categorical_token, _CATEGORICAL_FEATURES))}
        )
        vocabulary = sorted(
            value
            for (value,) in weighted_df.select(explode("traits")).distinct().collect()
        )
        encoded_df = CountVectorizerModel.from_vocabulary(
            vocabulary, "traits", "flags"
        ).transform(weighted_df)
        features_df = VectorAssembler(
            inputCols=[*_numeric_features(), "flags"], outputCol="features"
        ).transform(encoded_df)
        lr_model = LogisticRegression(
            labelCol="has_purchase",
            weightCol="count",
            regParam=prior_strength / num_examples,
            standardization=False,
            tol=1e-4,
        ).fit(features_df)
        return cls(
            base_rate,
            vocabulary,
            lr_model.coefficients.toArray().tolist(),
            lr_model.intercept,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PropensityModel":
        params = files.read_json(spark, path)
        if params is None:
            raise FileNotFoundError(f"there is no model at {path}")
        return cls(**params)

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    def score(self, examples: DataFrame) -> DataFrame:
        """Add `purchase_probability` to the output of `build_examples`. The label column is not used."""
        if not self.weights:
            return examples.withColumn("purchase_probability", lit(self.base_rate))
        numeric_features = _numeric_features().values()
        logit = sum(
            (
                weight * feature
                for weight, feature in zip(self.weights, numeric_features)
            ),
            self.intercept,
        )
        category_weights = pa.table(
            {
                "_value": self.trait_values,
                "_weight": self.weights[len(numeric_features) :],
            }
        )
        category_weights = examples.sparkSession.createDataFrame(category_weights)
        scored_df = examples.withColumn("_logit", logit)
        can_broadcast = fits_broadcast(category_weights)
        for feature_name in _CATEGORICAL_FEATURES:
            scored_df = lookup_join(
                scored_df.withColumn("_value", _categorical_token(feature_name)),
                category_weights,
                ["_value"],
                "left",
                can_broadcast,
            )
            scored_df = scored_df.withColumn(
                "_logit", expr("_logit + zeroifnull(_weight)")
            ).drop("_value", "_weight")
        return scored_df.withColumn(
            "purchase_probability", expr("1 / (1 + exp(-_logit))")
        ).drop("_logit")


def evaluate_holdout(scored_df: DataFrame, baseline_rate: float) -> DataFrame:
    """Return a single row with the exact ROC AUC and the mean squared errors of the model and a constant baseline."""
    counts_by_score = scored_df.groupBy("purchase_probability").agg(
        F.sum("has_purchase").alias("buyers"),
        F.sum(1 - col("has_purchase")).alias("others"),
    )
    ranked_df = add_running_aggregates(
        counts_by_score.withColumn("holdout", lit(0)),
        ["holdout"],
        ["purchase_probability"],
        sums={"others_below": col("others")},
    )

    def mse_sql(score_sql: str) -> str:
        return f"sum(buyers * pow(1 - {score_sql}, 2) + others * pow({score_sql}, 2)) / sum(buyers + others)"

    return ranked_df.selectExpr(
        "sum(buyers + others) AS sessions",
        "sum(buyers) AS purchase_sessions",
        "try_divide(sum(buyers * (others_below + others / 2)), double(sum(buyers)) * sum(others)) AS roc_area",
        f"{mse_sql('purchase_probability')} AS mean_squared_error",
        f"{mse_sql(f'{baseline_rate}D')} AS baseline_mean_squared_error",
    )
