"""Document quality scoring with hierarchical empirical Bayes.

A classifier gives each text a likelihood ratio, and the other documents with the same path and host
supply its prior. A path's rate of good documents is shrunk toward the host rate, and the host rate
toward the corpus rate. Shrinkage strength is estimated from the variance at each level.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    struct,
    xxhash64,
    zip_with,
)

from stakeline.llm.batches import vectors_to_matrix, make_text_udf
from stakeline.llm.ordering import sample_by_hash
from stakeline.llm.rows import expand_struct
from stakeline.llm.text_features import NUM_FEATURES, describe
from stakeline.operators.joins import join_lookup, join_salted
from stakeline.workspace import Store, scratch_tables, store

_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25

# Minimum and maximum prior strength at each level, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1e12)

# Smooths rates away from 0 and 1 so that no group is treated as certainly good or bad.
_RATE_EPSILON = 1e-4


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model and the ``base_rate`` of good documents in its training data."""

    weights: np.ndarray
    intercept: float
    base_rate: float

    def log_odds(self, features: Column) -> Column:
        """Return the log-odds that a document with these features is good."""
        terms = zip_with(
            features, lit(self.weights.tolist()), lambda x, weight: x * weight
        )
        return aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)


@dataclass(frozen=True)
class Priors:
    """The corpus-wide ``rate`` of good documents, and each prior's strength as a pseudo-count."""

    rate: float
    host_strength: float
    path_strength: float


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    training_rows: int = 50_000,
) -> DataFrame:
    """Return each document's id, ``host``, ``path``, ``quality_score`` and score components.

    ``host`` and ``path`` are expressions over ``documents`` that identify a site and a section of
    it. ``labels`` marks some ids as good (1) or bad (0). The classifier is trained on at most
    ``training_rows`` of them; all other statistics use the full corpus. ``text_score`` is the
    classifier's probability. ``host_rate`` and ``path_rate`` are leave-one-out posterior rates,
    based on labels where available and text scores otherwise. ``quality_score`` is the path rate
    updated by the text's likelihood ratio, and ``keep`` is true if it is at least 0.5.

    Null texts are treated as empty, and long texts are not truncated. A null host or path forms its
    own group. Null or unmatched labels are ignored, and multiple labels for one id are averaged.
    Without labels, every score is 0.5. Duplicate rows are each counted and returned, and empty
    input gives empty output. Other columns are not read.
    """
    spark = documents.sparkSession
    features_udf = make_text_udf(spark, "features array<float>", lambda: describe)
    features = documents.select(
        col(id_column).alias("id"),
        struct(host.alias("host"), path.alias("path")).alias("site"),
        expand_struct(features_udf(text_column)),
    )
    is_good = (col(label_column).cast("double") > 0).cast("double")
    mean_labels = labels.groupBy(col(id_column).alias("id")).agg(
        avg(is_good).alias("label")
    )
    with scratch_tables(spark) as store_temp:
        examples = store_temp(
            join_salted(store_temp(features), mean_labels, ["id"], "left")
        )
        classifier = _fit_classifier(examples, training_rows)
        scored = examples.withColumn("log_odds", classifier.log_odds(col("features")))
        outcome = coalesce("label", _sigmoid(col("log_odds"))).alias("outcome")
        with_rates = _with_posterior_rates(
            store_temp(scored.select("id", "site", "log_odds", outcome)), store_temp
        )

        log_likelihood_ratio = col("log_odds") - _logit(lit(classifier.base_rate))
        score = _sigmoid(_logit(col("path_rate")) + log_likelihood_ratio)
        return store(
            with_rates.select(
                col("id").alias(id_column),
                "site.*",
                _sigmoid(col("log_odds")).alias("text_score"),
                "host_rate",
                "path_rate",
                score.alias("quality_score"),
                (score >= 0.5).alias("keep"),
            )
        )


def _fit_classifier(examples: DataFrame, training_rows: int) -> QualityClassifier:
    """Fit a ridge logistic regression on standardised features using Newton's method."""
    labelled = examples.dropna(subset="label")
    sample_df = sample_by_hash(labelled, xxhash64("id"), training_rows, "features")
    sample = sample_df.select("features", "label").toArrow()
    if not len(sample):
        return QualityClassifier(np.zeros(NUM_FEATURES), 0.0, 0.5)
    features = vectors_to_matrix(sample["features"]).astype(float)
    labels = sample["label"].to_numpy()
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    weights = np.zeros(NUM_FEATURES + 1)
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = design_matrix.T @ (predicted - labels) + _RIDGE_PENALTY * weights
        hessian = (design_matrix.T * (predicted * (1 - predicted))) @ design_matrix
        weights -= np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
    coefs = weights[:-1] / scale
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    return QualityClassifier(coefs, float(weights[-1] - coefs @ mean), float(base_rate))


def _with_posterior_rates(scored: DataFrame, store_temp: Store) -> DataFrame:
    """Add the posterior ``host_rate`` and ``path_rate``, excluding each row's own ``outcome``."""
    outcome = col("outcome")
    path_stats = scored.groupBy("site").agg(
        count("*").cast("double").alias("rows"),
        F.sum(outcome).alias("good"),
        F.sum(outcome * outcome).alias("squares"),
    )
    # Wrap the host in a struct to make the join key null-safe.
    path_stats = store_temp(path_stats.withColumn("host", struct("site.host")))
    host_stats = path_stats.groupBy("host").agg(
        F.sum("rows").alias("host_rows"), F.sum("good").alias("host_good")
    )
    group_stats = store_temp(
        join_salted(path_stats, host_stats, ["host"], deal_by="site").drop("host")
    )
    priors = _estimate_priors(group_stats)

    def shrink_rate(
        sum_column: str, count_column: str, prior: Column, strength: float
    ) -> Column:
        return (col(sum_column) - outcome + strength * prior) / (
            col(count_column) - 1 + strength
        )

    host_rate = shrink_rate(
        "host_good", "host_rows", lit(priors.rate), priors.host_strength
    )
    path_rate = shrink_rate("good", "rows", host_rate, priors.path_strength)
    rates = {"host_rate": host_rate, "path_rate": path_rate}
    return join_lookup(scored, group_stats, ["site"]).withColumns(rates)


def _estimate_priors(group_stats: DataFrame) -> Priors:
    """Estimate priors from the host, path and document variance components of a nested ANOVA."""
    sums = group_stats.selectExpr(
        "count(*) AS paths",
        "sum(rows / host_rows) AS hosts",
        "sum(rows) AS total",
        "sum(good) AS good",
        "sum(squares) AS by_document",
        "sum(good * good / rows) AS by_path",
        "sum(good * host_good / host_rows) AS by_host",
        "sum(rows * rows / host_rows) AS nesting",
        "sum(rows * rows) / sum(rows) AS path_size",
        "sum(rows * host_rows) / sum(rows) AS host_size",
    ).first()
    if not sums.paths:
        return Priors(0.5, _PRIOR_STRENGTH_BOUNDS[1], _PRIOR_STRENGTH_BOUNDS[1])

    def estimate_variance(sum_of_squares: float, divisor: float) -> float:
        return max(sum_of_squares / divisor, 0.0) if divisor > 0.5 else 0.0

    within_var = estimate_variance(
        sums.by_document - sums.by_path, sums.total - sums.paths
    )
    path_var = estimate_variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * within_var,
        sums.total - sums.nesting,
    )
    noise = (sums.hosts - 1) * within_var + (sums.nesting - sums.path_size) * path_var
    host_var = estimate_variance(
        sums.by_host - sums.good**2 / sums.total - noise, sums.total - sums.host_size
    )

    def prior_strength(between_var: float) -> float:
        return float(
            np.clip(
                within_var / between_var if between_var else math.inf,
                *_PRIOR_STRENGTH_BOUNDS,
            )
        )

    return Priors(
        sums.good / sums.total, prior_strength(host_var), prior_strength(path_var)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(rate: Column) -> Column:
    return log((rate + _RATE_EPSILON) / (1 - rate + _RATE_EPSILON))
