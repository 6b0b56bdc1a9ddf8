"""Logistic regression that classifies events as meetings without using the event code as a feature.

Each categorical feature, such as the outlet or actor type, is target-encoded as the log odds of a
meeting for its value minus the overall log odds. This yields about a dozen dense features, which
Newton's method fits in a few iterations with identical results on every run.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.functions.numbers import parse_count, parse_plain_decimal
from eventshare.functions.urls import host
from eventshare.operators.prevalence import count_events
from eventshare.runtime import checkpoint, create_local_dataframe
from eventshare.sources.results import ResultStore

_CATEGORIES = ("type1", "type2", "country1", "country2", "named", "weekday", "outlet")
_FEATURES = (*_CATEGORIES, "tone", "mentions", "sources")

# Number of hash buckets shared by all categorical values; bounds the broadcast encoding table.
_HASH_KEYS = 2**18

# Smoothing pseudo-count that shrinks each value's meeting rate towards the overall rate.
_PRIOR_ROWS = 100

# Training rows use out-of-fold encodings to prevent target leakage.
_N_FOLDS = 5
_FOLD_SQL = f"int(pmod(xxhash64(globaleventid), {_N_FOLDS}))"

_MAX_LOG_ODDS = 15


def _category_columns() -> dict[str, Column]:
    return {
        "type1": F.col("actor1type1code"),
        "type2": F.col("actor2type1code"),
        "country1": F.col("actor1countrycode"),
        "country2": F.col("actor2countrycode"),
        "named": F.expr("if(actor1name != '', 1, 0) + if(actor2name != '', 2, 0)"),
        "weekday": F.expr("weekday(date(segment_ts))"),
        "outlet": host("sourceurl"),
    }


def extract_event_features(
    events: DataFrame, meeting_codes: Sequence[str]
) -> DataFrame:
    """Return one row per delivery with its features and ``is_meeting`` (null if it has no code)."""
    hashed_categories = [
        F.pmod(F.xxhash64(F.lit(name), value), F.lit(_HASH_KEYS)).alias(name)
        for name, value in _category_columns().items()
    ]
    tone = F.coalesce(parse_plain_decimal(F.col("avgtone")), F.lit(0.0))
    mentions, sources = (
        F.log1p(F.coalesce(parse_count(F.col(name), max_digits=9), F.lit(1)))
        for name in ("nummentions", "numsources")
    )
    return events.select(
        "globaleventid",
        "segment_ts",
        F.when(F.isnotnull("eventcode"), F.col("eventcode").isin(*meeting_codes)).alias(
            "is_meeting"
        ),
        *hashed_categories,
        (5 * F.tanh(tone / 20)).alias("tone"),
        mentions.alias("mentions"),
        sources.alias("sources"),
    ).distinct()


def _fit_target_encoding(labelled: DataFrame, overall: float) -> DataFrame:
    """Compute each key's ``log_odds`` array: one entry per held-out fold, then one for all folds."""
    keys = labelled.selectExpr(
        "is_meeting",
        f"{_FOLD_SQL} AS fold",
        f"explode(array({', '.join(_CATEGORIES)})) AS key",
    )

    def compute_log_odds(held_out_fold: int) -> Column:
        positives, negatives = (
            F.expr(f"sum(if(fold = {held_out_fold}, 0, {count_expr}))")
            for count_expr in ("meetings", "events - meetings")
        )
        return F.log(
            (positives / overall + _PRIOR_ROWS)
            / (negatives / (1 - overall) + _PRIOR_ROWS)
        )

    fold_counts = count_events(keys, "key", "fold")
    return fold_counts.groupBy("key").agg(
        F.array(*map(compute_log_odds, range(_N_FOLDS + 1))).alias("log_odds")
    )


def _apply_target_encoding(
    features: DataFrame, encodings: DataFrame, fold: str
) -> DataFrame:
    """Replace each categorical key with its log odds, or with 0 for unseen keys."""
    for name in _CATEGORIES:
        features = (
            features.join(F.broadcast(encodings.toDF(name, "log_odds")), name, "left")
            .withColumn(name, F.expr(f"coalesce(log_odds[{fold}], 0)"))
            .drop("log_odds")
        )
    return features


@dataclass(frozen=True)
class MeetingClassifier:
    """Classifier for :func:`extract_event_features` rows; ``evidence`` holds the target encodings."""

    evidence: DataFrame
    weights: dict[str, float]

    @classmethod
    def fit(cls, features: DataFrame) -> "MeetingClassifier":
        """Fit the model on the labelled rows."""
        labelled = features.filter("is_meeting IS NOT NULL")
        n_events, n_meetings = count_events(labelled).first()
        encodings = checkpoint(
            _fit_target_encoding(labelled, overall=(n_meetings + 1) / (n_events + 2))
        )
        # One all-zero row per class keeps the fit well defined when a class has no examples.
        dummy_rows = create_local_dataframe(
            features.sparkSession, [(0.0,), (1.0,)], "label double"
        )
        training_data = (
            _apply_target_encoding(labelled, encodings, _FOLD_SQL)
            .selectExpr("double(is_meeting) AS label", *_FEATURES)
            .union(dummy_rows.withColumns(dict.fromkeys(_FEATURES, F.lit(0.0))))
        )
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=10 / (n_events + 2)
        )
        model = regression.fit(assembler.transform(training_data))
        weights = dict(zip(_FEATURES, model.coefficients.toArray().tolist()))
        return cls(encodings, {"intercept": model.intercept, **weights})

    def score(self, features: DataFrame) -> DataFrame:
        """Predict each delivery's ``probability`` of being a meeting, strictly between 0 and 1."""
        terms = (F.col(name) * self.weights[name] for name in _FEATURES)
        clipped_log_odds = (
            f"greatest(-{_MAX_LOG_ODDS}, least({_MAX_LOG_ODDS}, log_odds))"
        )
        return (
            _apply_target_encoding(features, self.evidence, fold=str(_N_FOLDS))
            .withColumn("log_odds", sum(terms, F.lit(self.weights["intercept"])))
            .withColumn("probability", F.expr(f"1 / (1 + exp(-{clipped_log_odds}))"))
            .select("globaleventid", "segment_ts", "is_meeting", "probability")
        )

    def save(self, spark: SparkSession, root: str) -> None:
        """Save the model as the latest version under ``root``."""
        weights = create_local_dataframe(
            spark, list(self.weights.items()), "feature string, weight double"
        )
        ResultStore(spark, root).publish(
            {"evidence": self.evidence, "weights": weights.coalesce(1)}
        )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "MeetingClassifier":
        """Load the latest model saved under ``root``."""
        store = ResultStore(spark, root)
        return cls(store.read("evidence"), dict(store.read("weights").collect()))


def log_loss(scored: DataFrame) -> DataFrame:
    """Return one row with the number of ``labelled_rows`` and their mean ``log_loss``."""
    return scored.filter("is_meeting IS NOT NULL").selectExpr(
        "count(*) AS labelled_rows",
        "-avg(ln(if(is_meeting, probability, 1 - probability))) AS log_loss",
    )
