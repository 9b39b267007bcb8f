"""Word tokenization expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all

from leadline.functions.columns import ColumnOrName

# Word characters, matched after lowercasing. Any other character is a delimiter.
WORD_CHARACTERS = "[a-z0-9_]"

# A long word has more characters than this.
LONG_WORD_THRESHOLD = 5


def words(text: ColumnOrName, longer_than: int = 0) -> Column:
    """Split text into lowercase words, preserving order and duplicates. Null text returns null."""
    pattern = f"{WORD_CHARACTERS}{{{longer_than + 1},}}"
    return regexp_extract_all(lower(text), lit(pattern), 0)


def long_words(text: ColumnOrName) -> Column:
    """Extract the long words from text without materializing the short ones."""
    return words(text, LONG_WORD_THRESHOLD)
