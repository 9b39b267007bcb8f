"""Queries that train and apply models on the logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from leadline.functions.text import long_words
from leadline.functions.times import HOUR_MS, epoch_ms, floor_ms
from leadline.models.forecast import forecast_hourly
from leadline.models.repeats import (
    predict_repeats,
    build_repeat_examples,
    train_repeat_model,
)
from leadline.models.scripted import score_users
from leadline.models.subjects import train_topic_model
from leadline.operators.leads import USER, filter_user_quotes
from leadline.plans import inputs
from leadline.session import checkpoint, get_work_dir
from leadline.sources.files import Location


def repeat_quote_model(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    train_cutoff: str = "2024-01-22",
) -> DataFrame:
    """Train on users before the cutoff and predict which later users requote during the delay."""
    examples = checkpoint(
        build_repeat_examples(
            filter_user_quotes(inputs.read_valid_quotes(spark, data_dir))
        )
    )
    if examples.isEmpty():
        return examples.selectExpr("user_id", "repeated", "double(NULL) AS probability")
    is_train = col("ts_ms") < epoch_ms(train_cutoff)
    models_dir = Location(spark, f"{get_work_dir(spark, work_dir)}/repeat_models")
    version_dir = models_dir / f"version={len(models_dir.names())}"
    train_repeat_model(examples.filter(is_train), version_dir.path)
    predictions = predict_repeats(examples.filter(~is_train), version_dir.path)
    return predictions.select("user_id", "repeated", "probability")


def lead_volume_forecast(
    spark: SparkSession, data_dir: str, *, train_cutoff: str = "2024-01-22"
) -> DataFrame:
    """Forecast a week of hourly lead volume from earlier weeks and return it with the actuals."""
    joined = inputs.read_quotes_with_contacts(spark, data_dir)
    hourly_counts = (
        joined.groupBy(*USER)
        .agg(F.min("ts_ms").alias("ts_ms"))
        .groupBy(floor_ms("ts_ms", HOUR_MS).alias("hour_ms"))
        .agg(count("*").alias("leads"))
    )
    return forecast_hourly(
        checkpoint(hourly_counts), "leads", from_ms=epoch_ms(train_cutoff)
    )


def scripted_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bot score for each user with quotes, so bots can be excluded from leads."""
    return score_users(filter_user_quotes(inputs.read_valid_quotes(spark, data_dir)))


def line_subjects(
    spark: SparkSession, data_dir: str, *, num_topics: int = 12
) -> DataFrame:
    """Train a topic model on the lines' long words and assign each line its most likely topic."""
    lines = inputs.log(spark, data_dir, inputs.LINES)
    tokenized = checkpoint(
        lines.select("seq", "record_key", long_words("payload").alias("words"))
    )
    return train_topic_model(tokenized, num_topics).assign(tokenized)
