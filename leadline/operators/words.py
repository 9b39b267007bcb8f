"""Tokenization and word count operators for both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, length, posexplode

from leadline.functions.columns import ColumnOrName
from leadline.functions.text import LONG_WORD_THRESHOLD, long_words, words


def explode_words(lines: DataFrame, text: str = "payload") -> DataFrame:
    """Explode lines into one row per ``word``, with its position ``pos`` and the other columns."""
    return lines.select("*", posexplode(words(text)).alias("pos", "word")).drop(text)


def filter_words(rows: DataFrame, longer_than: int = LONG_WORD_THRESHOLD) -> DataFrame:
    """Keep the words with more than ``longer_than`` characters."""
    return rows.filter(length("word") > longer_than)


def posexplode_long_words(
    lines: DataFrame, longer_than: int = LONG_WORD_THRESHOLD
) -> DataFrame:
    """Return one row per long word, with its position among all the words of its line."""
    return lines.transform(explode_words).transform(filter_words, longer_than)


def explode_long_words(
    lines: DataFrame, *keep_cols: ColumnOrName, text: str = "payload"
) -> DataFrame:
    """Return one row per long ``word`` with ``keep_cols``. Use when positions are not needed."""
    return lines.select(*keep_cols, explode(long_words(text)).alias("word"))


def count_long_words(
    lines: DataFrame, *group_cols: str, text: str = "payload"
) -> DataFrame:
    """Compute the ``word_count`` of each long word, grouped by ``group_cols``."""
    words_df = explode_long_words(lines, *group_cols, text=text)
    return words_df.groupBy(*group_cols, "word").agg(count("*").alias("word_count"))
