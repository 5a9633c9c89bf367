"""Classify free-text questions by intent, using a model trained on questions labelled by staff.

The model is naive Bayes over character 4-grams. A typo affects only a few n-grams, label noise averages out, and
training is a single aggregation over the examples.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    try_divide,
    xxhash64,
)

from aftersale.functions.arithmetic import percent
from aftersale.functions.periods import as_of_timestamp
from aftersale.functions.text import lower_case
from aftersale.session import checkpoint

# The model is sent to every executor. It has NUM_FEATURES weights per intent, reduced if the total would exceed MODEL_SIZE.
NUM_FEATURES = 2**14
MODEL_SIZE = 2**22
SMOOTHING = 0.05

HOLDOUT_PERIOD = timedelta(days=7)


@dataclass(frozen=True)
class QuestionRouter:
    """A trained intent classifier. With no training examples, ``model`` is None and all predictions are null."""

    intents: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def train(
        cls,
        requests_df: DataFrame,
        weight_col: str | None = None,
        max_examples: int = 100_000,
    ) -> "QuestionRouter":
        """Train on rows with a non-null ``question`` and ``intent``, optionally weighted by ``weight_col``.

        Duplicates are merged and their weights summed. The top ``max_examples`` by weight are used, with ties broken by hash.
        """
        labelled_df = requests_df.selectExpr(
            "question", "intent", f"double({weight_col or 1}) AS weight"
        ).dropna()
        deduped_df = labelled_df.groupBy("question", "intent").agg(
            F.sum("weight").alias("weight")
        )
        examples_df = checkpoint(
            deduped_df.orderBy(desc("weight"), xxhash64("question", "intent")).limit(
                max_examples
            )
        )
        intents = sorted(
            row.intent for row in examples_df.select("intent").distinct().collect()
        )
        if not intents:
            return cls([], None)
        label = array_position(lit(intents), col("intent")) - 1
        features_df = _with_features(
            examples_df, max(1, min(NUM_FEATURES, MODEL_SIZE // len(intents)))
        )
        estimator = NaiveBayes(smoothing=SMOOTHING, weightCol="weight")
        return cls(intents, estimator.fit(features_df.withColumn("label", label)))

    def route(self, requests_df: DataFrame) -> DataFrame:
        """Add ``predicted_intent`` and ``margin`` columns, based only on the question text.

        The margin is the log odds of the top intent over the second, per 4-gram. Values near 0 mean the text is inconclusive.
        """
        if self.model is None:
            return requests_df.withColumns(
                {"predicted_intent": lit(None).cast("string"), "margin": lit(0.0)}
            )
        scores = sort_array(vector_to_array("rawPrediction"), asc=False)
        raw_margin = get(scores, 0) - get(scores, 1)
        return self.model.transform(
            _with_features(requests_df, self.model.numFeatures)
        ).select(
            *requests_df.columns,
            get(lit(self.intents), col("prediction").cast("int")).alias(
                "predicted_intent"
            ),
            coalesce(try_divide(raw_margin, size("grams")), lit(0.0)).alias("margin"),
        )


def split_train_test(
    requests_df: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split requests by time into train and test sets. The test set starts ``HOLDOUT_PERIOD`` before ``as_of``."""
    is_train = col("asked_at") < as_of_timestamp(as_of - HOLDOUT_PERIOD)
    return requests_df.filter(is_train), requests_df.filter(~is_train)


def compute_accuracy(routed_df: DataFrame) -> DataFrame:
    """Compute accuracy per labelled ``intent``, plus an overall rollup row where ``intent`` is null."""
    return (
        routed_df.dropna(subset=["question", "intent"])
        .withColumn("correct", col("predicted_intent") == col("intent"))
        .rollup("intent")
        .agg(
            count("*").alias("questions"), count_if("correct").alias("routed_as_tagged")
        )
        .withColumn("accuracy_pct", percent("routed_as_tagged", "questions"))
    )


def _with_features(requests_df: DataFrame, num_features: int) -> DataFrame:
    # Normalise all numbers to 0: the presence of a number helps predict the intent, but its value does not.
    text = regexp_replace(
        lower_case(concat_ws(" ", lit(""), "question", lit(""))), r"\d+", "0"
    )
    cleaned_text = regexp_replace(text, r"[^\p{L}0]+", " ")
    ngrams = array_distinct(regexp_extract_all(cleaned_text, lit("(?=(.{4}))")))
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(requests_df.withColumn("grams", ngrams))
