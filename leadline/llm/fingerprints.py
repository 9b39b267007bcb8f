"""Document fingerprinting with closed syncmers, using only built-in Spark functions.

A text is split into tokens, either words or characters. A *k-mer* (``k`` consecutive tokens) is an
*anchor* if its minimum-hash *s-mer* (``s`` consecutive tokens) is at its start or end (Edgar,
"Syncmers are more sensitive than minimizers", 2021). This depends only on the k-mer itself, so an
edit only affects the anchors it overlaps. Anchors are at most ``k - s`` tokens apart, so texts that
share ``2k - s - 1`` consecutive tokens share an anchor.

A fingerprint lists the anchors in order, each as a hexadecimal number that encodes its hash and its
distance from the previous anchor.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    conv,
    expr,
    get,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from leadline.functions.columns import ColumnOrName, column
from leadline.llm.corpus import deduplicate_by_key
from leadline.operators.lookup import lookup_join

# A word is a run of up to 24 characters. In scripts that are written without spaces (Thai to
# Myanmar, Khmer, Chinese and Japanese), each character is a separate token.
WORD_PATTERN = (
    r"[\x21-\x{0DFF}\x{10A0}-\x{177F}\x{1800}-\x{2E7F}\x{A000}-\x{D7FF}]{1,24}|\S"
)
CHARACTER_PATTERN = r"(?s)."

DISTANCE_RANGE = 2**8
HASH_RANGE = 2**32


@dataclass(frozen=True)
class Syncmers:
    """Syncmer scheme with token regex ``symbol`` and anchor density about ``2 / (k - s + 1)``."""

    k: int = 8
    s: int = 2
    symbol: str = WORD_PATTERN

    def __post_init__(self):
        if not 0 < self.s < self.k < DISTANCE_RANGE:
            raise ValueError(f"need 0 < s < k < {DISTANCE_RANGE}")

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Encode a text's anchors as one string. Identical texts have identical fingerprints.

        Texts are left-padded with empty tokens so that every token ends a k-mer, and very short
        ones are also right-padded. Even an empty text thus has an anchor. Null is treated as empty.
        """
        tokens = regexp_extract_all(
            coalesce(column(text), lit("")), lit(self.symbol), 0
        )
        return _evaluate_once(
            _evaluate_once(_evaluate_once(tokens, self._padded), self._inner_hashes),
            self._anchors,
        )

    def _padded(self, tokens: Column) -> Column:
        left_padding = array_repeat(lit(""), self.k - 1)
        right_padding = array_repeat(lit(""), self.k - self.s - size(tokens))
        return concat(left_padding, tokens, right_padding)

    def _inner_hashes(self, tokens: Column) -> Column:
        return transform(
            sequence(lit(0), size(tokens) - self.s),
            lambda pos: xxhash64(*(tokens[pos + offset] for offset in range(self.s))),
        )

    def _anchors(self, smer_hashes: Column) -> Column:
        """Select the closed syncmers from the s-mer hashes and encode them as a string."""
        span = self.k - self.s

        def is_closed(pos: Column) -> Column:
            boundary_min = least(smer_hashes[pos - 1], smer_hashes[pos + (span - 1)])
            return boundary_min == array_min(F.slice(smer_hashes, pos, span + 1))

        def encode_anchors(positions: Column) -> Column:
            def encode_anchor(pos: Column, index: Column) -> Column:
                kmer_hash = xxhash64(F.slice(smer_hashes, pos, span + 1)).bitwiseAND(
                    HASH_RANGE - 1
                )
                prev_pos = coalesce(get(positions, index - 1), lit(0))
                return F.hex(kmer_hash * DISTANCE_RANGE + (pos - prev_pos))

            return array_join(transform(positions, encode_anchor), " ")

        return _evaluate_once(
            F.filter(sequence(lit(1), size(smer_hashes) - span), is_closed),
            encode_anchors,
        )


def fingerprint_similarity(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the multiset Jaccard index of two fingerprints (0 to 1), or null if either is null.

    Anchors match on their hash and their distance from the previous anchor, so a passage still
    matches after it has been moved. Each anchor is matched at most once.
    """

    def tag_with_side(fingerprint: ColumnOrName, side: int) -> Column:
        codes = split(fingerprint, " ")
        return transform(codes, lambda code: shiftleft(xxhash64(code), 1) + side)

    def compute_jaccard(merged: Column) -> Column:
        """Score the sorted anchors, where a run from ``a`` directly precedes its match in ``b``."""

        def count_matches(starts: Column) -> Column:
            def add_run(acc: Column, run: Column) -> Column:
                value = merged[starts[run]]
                prev_value = get(merged, starts[run] - 1)
                overlap = least(
                    starts[run + 1] - starts[run], starts[run] - starts[run - 1]
                )
                return when(value.bitwiseXOR(prev_value) == 1, acc + overlap).otherwise(
                    acc
                )

            return aggregate(sequence(lit(1), size(starts) - 2), lit(0), add_run)

        run_starts = F.filter(
            sequence(lit(0), size(merged)),
            lambda pos: ~get(merged, pos).eqNullSafe(get(merged, pos - 1)),
        )
        return _evaluate_once(
            _evaluate_once(run_starts, count_matches),
            lambda n_matches: n_matches / (size(merged) - n_matches),
        )

    return _evaluate_once(
        sort_array(concat(tag_with_side(a, 0), tag_with_side(b, 1))), compute_jaccard
    )


def find_shared_passages(fingerprints: DataFrame, pairs: DataFrame) -> DataFrame:
    """Align the documents ``a`` and ``b`` of each pair and return one row per shared passage.

    ``fingerprints`` has the columns ``doc_id`` and ``fingerprint``. The n-th occurrence of an
    anchor in one document is matched with its n-th occurrence in the other. A passage is a run of
    consecutive ``anchors`` that are all offset by the same ``shift`` in ``b``. ``first`` and
    ``last`` are the 1-based positions in ``a`` of the tokens that end its first and last anchors.
    Null ids, unknown ids and null fingerprints produce no rows, and the inputs are deduplicated.
    """
    deduped_df = deduplicate_by_key(
        fingerprints.select("doc_id", "fingerprint"), "doc_id", "fingerprint"
    )
    pairs = pairs.select("a", "b").distinct()

    def explode_anchors(side: str, other_side: str) -> DataFrame:
        joined_df = lookup_join(
            pairs, deduped_df.toDF(side, "fingerprint"), [side], spread_by=other_side
        )
        codes_df = joined_df.selectExpr(
            "a", "b", "posexplode(split(fingerprint, ' ')) AS (no, code)"
        )
        code = _hex_to_long(col("code"))
        pair_window = Window.partitionBy("a", "b").orderBy("no")
        anchors_df = codes_df.withColumns(
            {
                "hash": code - code % DISTANCE_RANGE,
                f"in_{side}": F.sum(code % DISTANCE_RANGE).over(pair_window),
            }
        )
        occurrence = row_number().over(
            Window.partitionBy("a", "b", "hash").orderBy("no")
        )
        return anchors_df.withColumn("turn", occurrence).drop("code")

    matched_df = explode_anchors("a", "b").join(
        explode_anchors("b", "a").drop("no"), ["a", "b", "hash", "turn"]
    )
    shift_window = Window.partitionBy("a", "b", "shift").orderBy("no")
    return (
        matched_df.withColumn("shift", col("in_b") - col("in_a"))
        .withColumn("stretch", col("no") - row_number().over(shift_window))
        .groupBy("a", "b", "shift", "stretch")
        .agg(
            *map(
                expr, ("min(in_a) AS first", "max(in_a) AS last", "count(*) AS anchors")
            )
        )
        .drop("stretch")
    )


def _hex_to_long(code: Column) -> Column:
    return conv(code, 16, 10).cast("long")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, to avoid recomputation per array element."""
    return transform(array(value), lambda x: func(x))[0]
