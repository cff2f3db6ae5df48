"""Classification of bookings into process families from their free text, using naive Bayes on hashed words."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, count, lit, regexp_extract_all

from millrace.functions.text import ascii_lower, process_family
from millrace.operators.columns import with_columns_evaluated_once
from millrace.operators.filters import LOOKBACK_DAYS, is_recent, filter_not_null
from millrace.scratch import save

WORD_BUCKETS = 1 << 15
SMOOTHING = 0.01


def train_process_model(labelled: DataFrame) -> PipelineModel | None:
    """Train a model to predict ``known_process`` from ``operation_text``, or return None if the input is empty.

    Duplicate texts are very common, so each distinct example is tokenized once and weighted by its count.
    """
    examples = save(
        labelled.groupBy("operation_text", "known_process").agg(
            count("*").alias("weight")
        )
    )
    # Safe to collect: process codes have two digits, so there are at most 100.
    labels = sorted(
        row.known_process
        for row in examples.select("known_process").distinct().collect()
    )
    if not labels:
        return None
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS, binary=True
    )
    label_index = array_position(lit(labels), col("known_process")) - 1
    training = hashing_tf.transform(
        examples.withColumns({"words": _tokenize(), "label": label_index})
    )
    classifier = NaiveBayes(weightCol="weight", smoothing=SMOOTHING).fit(training)
    return PipelineModel(
        [
            hashing_tf,
            classifier,
            IndexToString(
                inputCol="prediction", outputCol="predicted_process", labels=labels
            ),
        ]
    )


def predict_process(bookings: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_process`` to bookings with an ``operation_text`` using the stored model, without a shuffle."""
    scored = PipelineModel.load(model_path).transform(
        bookings.withColumn("words", _tokenize())
    )
    return scored.select(*bookings.columns, "predicted_process")


def text_key_imputation(
    labor: DataFrame, model_path: str, test_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Train on the older labelled bookings, save the model to a new path, and predict the remaining bookings."""
    valid_labor = filter_not_null(labor, "end_ts", "operation_text")
    bookings = with_columns_evaluated_once(
        valid_labor, known_process=process_family("std_text_key")
    )
    is_training = col("known_process").isNotNull() & ~is_recent(
        valid_labor, "end_ts", test_days
    )
    to_predict = bookings.filter(~is_training)
    model = train_process_model(bookings.filter(is_training))
    if model is None:
        predictions = to_predict.withColumn(
            "predicted_process", lit(None).cast("string")
        )
    else:
        model.save(model_path)
        predictions = predict_process(to_predict, model_path)
    return predictions.select("row_seq", "known_process", "predicted_process")


def _tokenize() -> Column:
    return regexp_extract_all(ascii_lower("operation_text"), lit(r"[\p{L}\p{N}]+"), 0)
