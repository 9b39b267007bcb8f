"""Predict whether a new user will request another quote within their first request's hold period."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, expr, floor, row_number

from leadline.functions.requests import HOLD_MS
from leadline.functions.times import utc_hour
from leadline.operators.dedup import first_by_key
from leadline.operators.leads import USER
from leadline.schemas import ARRIVAL_ORDER

# Higher offer counts are data errors. Cap them so they do not dominate training.
MAX_OFFERS = 40
HOURS_PER_PART_OF_DAY = 6
REGULARISATION = 0.01


def build_repeat_examples(quotes: DataFrame, hold_ms: int = HOLD_MS) -> DataFrame:
    """Return each user's first quote, labelled ``repeated`` if another followed within ``hold_ms``."""
    row_num = row_number().over(Window.partitionBy(*USER).orderBy(*ARRIVAL_ORDER))
    ranked = quotes.select(
        *USER, *ARRIVAL_ORDER, "quotes_number", row_num.alias("place")
    )
    is_repeated = expr(f"count(*) = 2 AND max(ts_ms) - min(ts_ms) <= {hold_ms}")
    return first_by_key(
        ranked.filter("place <= 2").drop("place"), USER, repeated=is_repeated
    )


def train_repeat_model(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression on offer count and time of day, and save it to ``path``."""
    train_df = examples.select(
        _build_feature_vector(), col("repeated").cast("double").alias("label")
    )
    if train_df.isEmpty():
        raise ValueError("there are no examples to learn from")
    estimator = LogisticRegression(family="binomial", regParam=REGULARISATION, tol=1e-4)
    estimator.fit(train_df).save(path)


def predict_repeats(examples: DataFrame, path: str) -> DataFrame:
    """Add the saved model's repeat ``probability``, using only features of the first quote."""
    scored = LogisticRegressionModel.load(path).transform(
        examples.select("*", _build_feature_vector())
    )
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def _build_feature_vector() -> Column:
    offer_count = expr(f"least(greatest(quotes_number, 0), {MAX_OFFERS})")
    # Missing counts are read as 0, so 0 is less informative than 1 and gets its own indicator.
    has_no_offers = expr("quotes_number <= 0")
    time_bucket = floor(utc_hour("ts_ms") / HOURS_PER_PART_OF_DAY)
    time_one_hot = [
        time_bucket == bucket for bucket in range(24 // HOURS_PER_PART_OF_DAY)
    ]
    features = [
        feature.cast("double")
        for feature in (offer_count, has_no_offers, *time_one_hot)
    ]
    return array_to_vector(array(*features)).alias("features")
