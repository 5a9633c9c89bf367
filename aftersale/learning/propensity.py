"""Predict the probability that an order line is returned.

The model is a logistic regression on the historical return rates of the line's customer, product, brand and category.
These keys are target-encoded, so the model has only a few coefficients regardless of the number of customers.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    get,
    least,
    lit,
    log,
    pmod,
    try_divide,
    when,
)

from aftersale.functions.arithmetic import coalesce_zero
from aftersale.functions.periods import as_of_timestamp
from aftersale.operators.joins import join_lookup
from aftersale.plans.policy.cohorts import (
    COHORT_MATURITY_DAYS,
    get_delivered_order_items,
)
from aftersale.session import checkpoint
from aftersale.tables import Tables

# Smoothing strength per key: each rate is shrunk towards the overall rate by this many pseudo-observations.
PRIOR_LINES = {"customer_id": 15, "product_id": 60, "brand": 100, "category": 100}

# Training lines use out-of-fold rates, with folds assigned by order, to prevent target leakage.
FOLDS = 5

SCORE_BINS = 1_000_000


def score_holdout_lines(silver: Tables, cutoff: datetime) -> DataFrame:
    """Train on data available before ``cutoff`` and predict ``return_probability`` for every later order line.

    ``was_returned`` is the actual outcome, kept for evaluation only. The model never uses it.
    """
    is_train = col("order_date") < as_of_timestamp(cutoff)
    # The most recent training lines are right-censored; the exposure feature lets the model account for that.
    days_observed = least(
        datediff(as_of_timestamp(cutoff), "order_date") + 1, lit(COHORT_MATURITY_DAYS)
    )
    lines_df = checkpoint(
        get_delivered_order_items(silver).select(
            "order_item_id",
            *PRIOR_LINES,
            col("requests").isNotNull().alias("was_returned"),
            when(
                is_train,
                coalesce_zero(
                    (col("first_requested_at") < as_of_timestamp(cutoff)).cast("int")
                ),
            ).alias("label"),
            when(is_train, pmod(F.hash("order_id"), lit(FOLDS))).alias("fold"),
            when(is_train, log(days_observed / COHORT_MATURITY_DAYS))
            .otherwise(0.0)
            .alias("exposure"),
        )
    )
    overall_rate = lines_df.agg(avg("label")).first()[0] or 0.0
    if 0 < overall_rate < 1:
        features_df = checkpoint(_with_features(lines_df, overall_rate))
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
            features_df.filter("label IS NOT NULL")
        )
        holdout_df = model.transform(features_df.filter("label IS NULL"))
        probability = vector_to_array("probability")[1]
    else:
        holdout_df = lines_df.filter("label IS NULL")
        probability = lit(overall_rate)
    # Round away floating-point noise that depends on the order in which task gradients are summed.
    return holdout_df.select(
        "order_item_id",
        "was_returned",
        F.round(probability, 6).alias("return_probability"),
    )


def compute_auc(scored_df: DataFrame) -> DataFrame:
    """Return one row with ``auc``, the probability that a returned line scores higher than a non-returned one.

    Ties count as half. Scores are bucketed into ``SCORE_BINS`` bins, so only the histogram needs a global sort.
    """
    histogram_df = scored_df.groupBy(
        F.round(col("return_probability") * SCORE_BINS).alias("step")
    ).agg(
        count_if("was_returned").alias("returned"),
        count_if(~col("was_returned")).alias("kept"),
        F.sum("return_probability").alias("expected"),
    )
    negatives_below = F.sum("kept").over(Window.orderBy("step")) - col("kept") / 2
    return histogram_df.withColumn("wins", col("returned") * negatives_below).agg(
        coalesce_zero(F.sum(col("returned") + col("kept"))).alias("line_count"),
        coalesce_zero(F.sum("returned")).alias("returned_lines"),
        F.round(F.sum("expected"), 1).alias("expected_returns"),
        try_divide(
            F.sum("wins"), F.sum("returned").cast("double") * F.sum("kept")
        ).alias("auc"),
    )


def _with_features(lines_df: DataFrame, overall_rate: float) -> DataFrame:
    train_df = lines_df.filter("label IS NOT NULL")
    encoded_df = lines_df
    fold_filters = [col("fold") == fold for fold in range(FOLDS)]
    for key, prior_lines in PRIOR_LINES.items():
        counts_df = train_df.groupBy(key).agg(
            array(*(count_if(in_fold) for in_fold in fold_filters), count("*")).alias(
                "sold"
            ),
            array(
                *(count_if(in_fold & (col("label") == 1)) for in_fold in fold_filters),
                F.sum("label"),
            ).alias("returned"),
        )
        # The feature is log(smoothed rate / overall rate), which is 0 for both average and unseen keys.
        lift = (_out_of_fold_count("returned") / overall_rate + prior_lines) / (
            _out_of_fold_count("sold") + prior_lines
        )
        encoded_df = (
            join_lookup(encoded_df, counts_df, key, "left")
            .withColumn(key, log(lift))
            .drop("sold", "returned")
        )
    features = array_to_vector(array(*PRIOR_LINES, "exposure"))
    return encoded_df.select(
        "order_item_id", "was_returned", "label", features.alias("features")
    )


def _out_of_fold_count(counts_col: str) -> Column:
    """Subtract the row's own fold count from the total (the last array element). Holdout rows get the full total."""
    return coalesce_zero(get(counts_col, FOLDS)) - coalesce_zero(
        get(counts_col, "fold")
    )
