"""Reconstruct full maximal repeats from the short overlapping repeats found within segments.

A maximal repeat can only start at a left-diverse window: one whose occurrences differ in their
preceding byte. Suffixes are extracted only at those few positions, each up to the end of its run
of repeated text. Identical suffixes are deduplicated before the shuffle. Spark sorts the rest into
a sparse suffix array, and a single stack-based pass traverses its longest common prefix (LCP)
interval tree, keeping only one path in memory at a time.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, substring

from leadline.llm.corpus import repartition_for_compute, staged
from leadline.operators.lookup import lookup_join

# Sentinel for the preceding byte when it differs between occurrences, or one starts a document.
LEFT_DIVERSE = -1
COMMON_BYTE_BEFORE = f"if(min(before) = max(before), min(before), {LEFT_DIVERSE})"
GROUPS_PER_BATCH = 2**12


class Interval(NamedTuple):
    """An LCP interval: a range of suffix ranks that share a prefix of ``length`` bytes."""

    first_doc_id: int
    first_start: int
    length: int
    last_doc_id: int
    before: int
    first_rank: int
    last_rank: int

    def extended(self, child: "Interval") -> "Interval":
        return Interval(
            *min(self[:2], child[:2]),
            self.length,
            max(self.last_doc_id, child.last_doc_id),
            self.before if self.before == child.before else LEFT_DIVERSE,
            self.first_rank,
            child.last_rank,
        )

    def is_group(self, min_length: int) -> bool:
        is_cross_document = self.first_doc_id != self.last_doc_id
        return (
            is_cross_document
            and self.before == LEFT_DIVERSE
            and self.length >= min_length
        )


def find_maximal_repeat_groups(
    texts: DataFrame, spans: DataFrame, min_length: int
) -> DataFrame:
    """Find all occurrences of the byte-level maximal repeats shared by two or more ``texts``.

    ``spans`` (``doc_id``, ``start``, ``length``) must cover every window of those repeats, and a
    span must start at every position where a repeat starts.
    """
    suffixes = staged(_find_branching_suffixes(texts, spans, min_length))
    distinct_suffixes = suffixes.groupBy("digest", "suffix").agg(
        expr("min(struct(doc_id AS first_doc_id, start AS first_start)) AS first"),
        expr("max(doc_id) AS last_doc_id"),
        expr(f"{COMMON_BYTE_BEFORE} AS before"),
    )
    sorted_suffixes = repartition_for_compute(
        distinct_suffixes, substring("suffix", 1, min_length)
    ).sortWithinPartitions("suffix")
    ranked = sorted_suffixes.selectExpr(
        "*", "first.*", "monotonically_increasing_id() AS rank"
    )
    schema = ", ".join(
        ["digest binary", *(f"{name} long" for name in Interval._fields)]
    )
    intervals = staged(
        ranked.mapInArrow(
            lambda batches: _scan_sorted_suffixes(batches, min_length), schema
        )
    )

    group_cols = ("first_doc_id", "first_start", "length")
    ranks = intervals.filter("digest IS NOT NULL").selectExpr(
        "digest", "first_rank AS rank"
    )
    members = intervals.filter("digest IS NULL").selectExpr(
        *group_cols, "explode(sequence(first_rank, last_rank)) AS rank"
    )
    positions = suffixes.select("digest", "doc_id", "start")
    occurrences = lookup_join(
        positions, members.join(ranks, "rank"), ["digest"], spread_by="doc_id"
    )
    return occurrences.select(*group_cols, "doc_id", "start")


def _find_branching_suffixes(
    texts: DataFrame, spans: DataFrame, width: int
) -> DataFrame:
    """Return maximal repeat start positions with their preceding byte (``before``) and ``suffix``."""
    starts = spans.groupBy("doc_id", "start").agg(expr("max(start + length) AS end"))
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = (
        starts.withColumn("after_gap", col("start") + width > prev_max_end + 1)
        .withColumn("run", count_if("after_gap").over(doc_window))
        .withColumn("end", F.max("end").over(Window.partitionBy("doc_id", "run")))
    )
    candidates = staged(
        runs.join(texts, "doc_id").selectExpr(
            "doc_id",
            "start",
            "end",
            f"substring(text, start + 1, {width}) AS window",
            f"if(start = 0, {LEFT_DIVERSE}, int(conv(hex(substring(text, start, 1)), 16, 10))) before",
        )
    )
    is_branching = expr(
        f"{COMMON_BYTE_BEFORE} = {LEFT_DIVERSE} AND min(doc_id) != max(doc_id)"
    )
    branching_windows = (
        candidates.groupBy("window")
        .agg(is_branching.alias("branches"))
        .filter("branches")
    )
    repeat_starts = lookup_join(
        candidates, branching_windows, ["window"], spread_by="doc_id"
    ).join(texts, "doc_id")
    return repeat_starts.selectExpr(
        "doc_id",
        "start",
        "before",
        "substring(text, start + 1, `end` - start) AS suffix",
        "unhex(sha2(suffix, 256)) AS digest",
    )


def _scan_sorted_suffixes(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"digest": pa.binary(), **dict.fromkeys(Interval._fields, pa.int64())}
    )
    rows = []
    for digest, interval in _iter_suffixes_and_intervals(
        row for batch in batches for row in batch.to_pylist()
    ):
        if digest is not None or interval.is_group(min_length):
            rows.append({"digest": digest, **interval._asdict()})
        if len(rows) == GROUPS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_suffixes_and_intervals(
    suffixes: Iterable[dict],
) -> Iterator[tuple[bytes | None, Interval]]:
    """Yield ``(digest, leaf)`` per sorted suffix and ``(None, interval)`` as each interval closes."""
    stack, prev_suffix = [], b""

    def close_intervals(lcp_length: int) -> Iterator[tuple[None, Interval]]:
        while stack and stack[-1].length > lcp_length:
            closed = stack.pop()
            yield None, closed
            if stack and stack[-1].length >= lcp_length:
                stack[-1] = stack[-1].extended(closed)
            else:
                stack.append(closed._replace(length=lcp_length))

    for row in suffixes:
        yield from close_intervals(_common_prefix_length(prev_suffix, row["suffix"]))
        prev_suffix = row["suffix"]
        first_occurrence = (row["first_doc_id"], row["first_start"])
        rank_range = row["rank"], row["rank"]
        stack.append(
            Interval(
                *first_occurrence,
                len(prev_suffix),
                row["last_doc_id"],
                row["before"],
                *rank_range,
            )
        )
        yield row["digest"], stack[-1]
    yield from close_intervals(0)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.frombuffer(left[:min_length], np.uint8) != np.frombuffer(
        right[:min_length], np.uint8
    )
    return int(mismatches.argmax()) if mismatches.any() else min_length
