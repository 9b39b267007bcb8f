"""Exact substring deduplication across documents, using suffix arrays.

A suffix array over the whole corpus would not fit in a single task, and nearly all of it would be
unique text. Suffixes are therefore partitioned by content (see :mod:`leadline.llm.segments`):

1. Shuffle only the anchors, to find those that occur in more than one document.
2. Extract the segments with those anchors, and deduplicate them within each chunk of documents.
3. Repartition the segments by anchor, and scan each task's suffix array for maximal repeats.
   Hashes are only used for partitioning; equality is always checked on the bytes.

A skewed anchor, with too many segments for one task, is exploded into individual windows. Each of
its intervals is then one window with all its occurrences, which partial aggregation can compute at
any scale.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    size,
    struct,
    when,
)

from leadline.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
)
from leadline.llm.corpus import (
    deduplicate_by_key,
    repartition_for_compute,
    staged,
    unpack_row,
    pack_row,
)
from leadline.llm.repeat_groups import find_maximal_repeat_groups
from leadline.llm.segments import split_into_segments
from leadline.llm.suffix_array import Occurrences, find_maximal_repeats
from leadline.llm.texts import iter_chunk_bounds, iter_chunks
from leadline.operators.lookup import lookup_join

MIN_LENGTH = 50
SEGMENTS_PER_ANCHOR = 4096

SLAB_BYTES = 2**22
TEXT_BYTES_PER_BUCKET = 2**24
SEGMENTS_SORTED_AT_ONCE = 2**10

SEGMENT_SCHEMA = (
    "anchor long, bytes binary, doc_id long, starts array<long>, repeated boolean,"
    " later array<struct<doc_id: long, start: long>>"
)
SPAN_SCHEMA = "doc_id long, starts array<long>, shift long, length long"
CUT_SCHEMA = "kept binary, removed array<struct<start: long, length: long>>"


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return every occurrence of each maximal repeat shared by two or more documents.

    A repeat is a substring of at least ``min_length`` bytes. It is maximal if its occurrences are
    neither all preceded nor all followed by the same byte. Each row contains the group's first
    occurrence (``first_doc_id``, ``first_start``), its ``length``, and the ``doc_id`` and ``start``
    of one occurrence. Groups can nest, so the row count is quadratic in text length for periodic
    text or many near-duplicates. ``segments_per_anchor`` does not affect the result. Nulls and
    duplicate ids are handled as in :func:`remove_repeats`.
    """
    texts = _prepare_binary_texts(
        deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    )
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0]
    segments = _find_shared_segments(texts, total_bytes, min_length)
    non_skewed, skewed = _split_by_anchor_frequency(segments, segments_per_anchor)
    non_skewed_matches = _map_anchor_batches(
        non_skewed, partial(_all_occurrences, width=min_length), SPAN_SCHEMA
    )
    matches = staged(
        non_skewed_matches.union(
            _window_groups(skewed, min_length).select(*non_skewed_matches.columns)
        )
    )
    first_doc_spans = matches.select(
        "shift", "length", "doc_id", explode("starts").alias("start")
    )
    later_doc_spans = matches.join(segments, ["doc_id", "starts"]).select(
        "shift", "length", inline("later")
    )
    spans = first_doc_spans.union(later_doc_spans).selectExpr(
        "doc_id", "start + shift AS start", "length"
    )
    return find_maximal_repeat_groups(texts, spans, min_length)


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Add the columns ``kept`` (the deduplicated bytes) and ``removed`` (the merged removed spans).

    A byte is removed if it is part of a substring of ``min_length`` UTF-8 bytes that also occurs in
    a document with a smaller ``doc_id``. The first document containing a passage therefore keeps
    all of its own occurrences.

    Null text is treated as empty. Rows are deduplicated by id, keeping the greatest text. Rows with
    a null id are excluded from matching. Other columns are preserved, except that existing ``kept``
    and ``removed`` columns are replaced. Empty input returns no rows.
    """
    return unpack_row(
        _cut(docs, min_length, segments_per_anchor), "row", "kept", "removed"
    )


def drop_repeated_passages(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Replace each document's ``text`` with the text retained by :func:`remove_repeats`.

    Partially removed characters are removed in full, and documents reduced to whitespace are
    dropped. Documents with nothing removed are returned unchanged, even if they are empty.
    """
    deduplicated = _cut(docs, min_length, SEGMENTS_PER_ANCHOR, whole_characters=True)
    is_unchanged = size("removed") == 0
    remaining_text = col("kept").cast("string")
    rewritten = deduplicated.withColumn(
        "text", when(is_unchanged, col("row.text")).otherwise(remaining_text)
    )
    return unpack_row(
        rewritten.filter(is_unchanged | col("text").rlike(r"\S")), "row", "text"
    )


def _cut(
    docs: DataFrame,
    min_length: int,
    segments_per_anchor: int,
    whole_characters: bool = False,
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``kept`` bytes and ``removed`` spans."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    spans = staged(
        _find_spans_to_remove(
            _prepare_binary_texts(docs), min_length, segments_per_anchor
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "length")).alias("spans"))
    )
    docs_with_spans = docs.select(pack_row(docs).alias("row"), "doc_id").join(
        spans, "doc_id", "left"
    )

    def remove_spans_in_chunks(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = (
            (texts.slice(*bounds), spans.slice(*bounds))
            for bounds in iter_chunk_bounds(texts, SLAB_BYTES)
        )
        return pa.concat_arrays(
            [_remove_spans(*chunk, whole_characters) for chunk in chunks]
        )

    text = coalesce("row.text", lit("")).cast("binary")
    result_col = arrow_udf(remove_spans_in_chunks, CUT_SCHEMA)(
        text, coalesce("spans", array())
    )
    # The generator blocks predicate pushdown, so the UDF is evaluated only once per text.
    return docs_with_spans.select("row", inline(array(result_col)))


def _prepare_binary_texts(docs: DataFrame) -> DataFrame:
    valid_docs = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    return valid_docs.select(col("doc_id").cast("long"), col("text").cast("binary"))


def _find_spans_to_remove(
    texts: DataFrame, min_length: int, segments_per_anchor: int
) -> DataFrame:
    """Return overlapping spans (``doc_id``, ``start``, ``length``) seen in earlier documents."""
    digests = staged(
        texts.selectExpr(
            "doc_id", "unhex(sha2(text, 256)) AS digest", "length(text) AS length"
        )
    ).filter(col("length") >= min_length)
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    exact_duplicates = staged(
        digests.join(originals, "doc_id", "left_anti").selectExpr(
            "doc_id", "0L AS start", "length"
        )
    )
    total_bytes = digests.agg(F.sum("length")).first()[0]
    segments = _find_shared_segments(
        texts.join(exact_duplicates, "doc_id", "left_anti"), total_bytes, min_length
    )
    non_skewed, skewed = _split_by_anchor_frequency(segments, segments_per_anchor)
    windows = _window_groups(skewed, min_length).filter("doc_id > first_doc_id")
    repeats = (
        _map_anchor_batches(
            non_skewed, partial(_later_occurrences, width=min_length), SPAN_SCHEMA
        )
        .union(windows.select("doc_id", "starts", "shift", "length"))
        .withColumn("start", explode("starts"))
        .selectExpr("doc_id", "start + shift AS start", "length")
    )
    return repeats.union(segments.selectExpr("inline(later)", "length(bytes)")).union(
        exact_duplicates
    )


def _find_shared_segments(
    texts: DataFrame, total_bytes: int | None, width: int
) -> DataFrame:
    """Return segments whose anchor occurs in two or more documents, deduplicated per chunk.

    ``starts`` holds the offsets in the chunk's first document containing the segment, and ``later``
    holds the occurrences in its other documents. ``later`` stays in the staged table and is not
    shuffled by anchor.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        math.ceil((total_bytes or 0) / TEXT_BYTES_PER_BUCKET), 4 * num_partitions
    )
    bucketed = texts.mapInArrow(
        lambda batches: (
            _bucket_anchors(chunk, width, num_buckets)
            for chunk in iter_chunks(batches, SLAB_BYTES)
        ),
        "bucket long, anchors array<long>, doc_ids array<long>",
    )
    shared_anchors = bucketed.groupBy("bucket").applyInArrow(
        _find_shared_anchors, "doc_id long, anchor long"
    )
    anchors_by_doc = staged(
        shared_anchors.groupBy("doc_id").agg(collect_list("anchor").alias("anchors"))
    )
    return staged(
        texts.join(anchors_by_doc, "doc_id").mapInArrow(
            lambda batches: (
                _extract_segments(chunk, width)
                for chunk in iter_chunks(batches, SLAB_BYTES)
            ),
            SEGMENT_SCHEMA,
        )
    )


def _split_by_anchor_frequency(
    segments: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split segments into (non-skewed, skewed). A skewed anchor has over ``limit`` segments."""
    skewed_anchors = staged(
        segments.groupBy("anchor").count().filter(col("count") > limit)
    )
    joined = lookup_join(
        segments.drop("later"), skewed_anchors, ["anchor"], "left", "doc_id"
    )
    return joined.filter("count IS NULL").drop("count"), joined.filter(
        "count > 0"
    ).drop("count")


def _map_anchor_batches(
    segments: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to small batches of segments, keeping each anchor in a single batch."""
    by_anchor = repartition_for_compute(segments, "anchor").sortWithinPartitions(
        "anchor"
    )
    return by_anchor.mapInArrow(
        lambda batches: map(batch_fn, _rebatch_by_anchor(batches)), schema
    )


def _window_groups(segments: DataFrame, width: int) -> DataFrame:
    """Find repeats as :func:`_all_occurrences` does, treating each window as its own segment."""
    windows = (
        segments.drop("anchor")
        .withColumn("shift", expr(f"explode(sequence(0L, length(bytes) - {width}))"))
        .withColumn("bytes", expr(f"substring(bytes, shift + 1, {width})"))
    )
    window_stats = windows.groupBy("bytes").agg(
        F.min("doc_id").alias("first_doc_id"),
        expr("count(*) > 1 OR any(repeated) AS recurs"),
    )
    return lookup_join(
        windows, window_stats.filter("recurs"), ["bytes"], spread_by="doc_id"
    ).selectExpr("first_doc_id", f"{width}L AS length", "doc_id", "starts", "shift")


def _bucket_anchors(
    chunk: pa.RecordBatch, width: int, num_buckets: int
) -> pa.RecordBatch:
    """Pack a chunk's distinct (anchor, document) pairs into one row per hash bucket.

    An anchor that occurs in many of the chunk's documents is already known to be shared, and is
    salted to avoid skew. Only one of its pairs goes to the unsalted bucket. All of its pairs go to
    a bucket salted per chunk, where they are still detected as shared because they arrive together.
    """
    segments = split_into_segments(chunk["text"], width)
    order = np.argsort(segments.anchors, kind="stable")
    pair_idx = order[find_runs(segments.anchors[order], segments.owners[order])[0]]
    anchors = segments.anchors[pair_idx]
    doc_ids = chunk["doc_id"].to_numpy()[segments.owners[pair_idx]]

    _, doc_freqs = find_runs(anchors)
    is_frequent = np.repeat(doc_freqs > 2, doc_freqs)
    unsalted_idx = np.flatnonzero(~is_frequent | (concat_ranges(doc_freqs) == 0))
    salted_idx = np.flatnonzero(is_frequent)
    salt = chunk["doc_id"][0].as_py() % num_buckets
    bucket_ids = (
        np.concatenate([anchors[unsalted_idx], anchors[salted_idx] + salt])
        % num_buckets
    )
    bucket_order = np.argsort(bucket_ids)
    output_idx = np.concatenate([unsalted_idx, salted_idx])[bucket_order]
    bucket_ids = bucket_ids[bucket_order]
    run_starts, counts = find_runs(bucket_ids)
    return pa.record_batch(
        {
            "bucket": bucket_ids[run_starts],
            "anchors": to_list_array(anchors[output_idx], counts),
            "doc_ids": to_list_array(doc_ids[output_idx], counts),
        }
    )


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    anchors, doc_ids = (
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in ("anchors", "doc_ids")
    )
    order = np.argsort(anchors)
    _, counts = find_runs(anchors[order])
    shared_idx = order[np.repeat(counts > 1, counts)]
    return pa.table({"doc_id": doc_ids[shared_idx], "anchor": anchors[shared_idx]})


def _extract_segments(chunk: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return one row per distinct segment whose anchor is in the chunk's ``anchors`` column."""
    segments = split_into_segments(chunk["text"], width)
    has_shared_anchor = pc.is_in(segments.anchors, chunk["anchors"].flatten())
    segments = segments.select(has_shared_anchor.to_numpy(zero_copy_only=False))
    data, offsets = get_bytes_and_offsets(chunk["text"])
    padded = sliding_window_view(np.pad(data, (0, 2 * width)), 2 * width)
    in_segment = np.arange(2 * width) < segments.lengths[:, None]
    segment_bytes = padded[offsets[segments.owners] + segments.starts][in_segment]
    encoded = to_binary_array(segment_bytes, segments.lengths).dictionary_encode()

    codes = encoded.indices.to_numpy()
    doc_ids = chunk["doc_id"].to_numpy()[segments.owners]
    order = np.lexsort((doc_ids, codes))
    codes = codes[order]
    doc_ids = doc_ids[order]
    starts = segments.starts[order]
    run_starts, counts = find_runs(codes)
    in_first_doc = doc_ids == doc_ids[run_starts][codes]
    first_doc_counts = np.bincount(codes[in_first_doc])
    later_occurrences = pa.StructArray.from_arrays(
        [doc_ids[~in_first_doc], starts[~in_first_doc]], ["doc_id", "start"]
    )
    return pa.record_batch(
        {
            "anchor": segments.anchors[order[run_starts]],
            "bytes": encoded.dictionary,
            "doc_id": doc_ids[run_starts],
            "starts": to_list_array(starts[in_first_doc], first_doc_counts),
            "repeated": counts > 1,
            "later": to_list_array(later_occurrences, counts - first_doc_counts),
        }
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted segments into small batches, keeping each anchor in a single batch."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        run_starts, _ = find_runs(combined["anchor"].to_numpy())
        boundaries = run_starts[find_runs(run_starts // SEGMENTS_SORTED_AT_ONCE)[0]]
        for start, end in pairwise(boundaries):
            yield combined[start:end]
        pending = [combined[boundaries[-1] :]]
    yield from pending


def _find_segment_repeats(segments: pa.RecordBatch, width: int) -> Occurrences:
    """Find maximal repeats in a batch, building the suffix array from distinct segments only."""
    encoded = segments["bytes"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    counts = np.bincount(codes)
    is_repeated = counts > 1
    is_repeated[codes[segments["repeated"].to_numpy(zero_copy_only=False)]] = True
    matches = find_maximal_repeats(encoded.dictionary, is_repeated, width)

    match_idx = lengths_to_row_indices(counts[matches.strings])
    row_idx = np.argsort(codes)[
        concat_ranges(
            counts[matches.strings], lengths_to_offsets(counts)[matches.strings]
        )
    ]
    return Occurrences(
        matches.repeats[match_idx],
        row_idx,
        matches.starts[match_idx],
        matches.lengths[match_idx],
    )


def _all_occurrences(segments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return each repeat group's occurrences, with ``shift`` as the offset within the segment."""
    _, row_idx, shifts, lengths = _find_segment_repeats(segments, width)
    location_cols = {
        name: segments[name].take(row_idx) for name in ("doc_id", "starts")
    }
    return pa.record_batch(location_cols | {"shift": shifts, "length": lengths})


def _later_occurrences(segments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the span of each segment covered by repeats that also occur in an earlier document.

    A segment is shorter than two windows, so its repeats always merge into a single span.
    """
    group_ids, row_idx, shifts, lengths = _find_segment_repeats(segments, width)
    doc_ids = segments["doc_id"].to_numpy()[row_idx]
    in_later_doc = (
        doc_ids > np.minimum.reduceat(doc_ids, find_runs(group_ids)[0])[group_ids]
    )
    starts = np.full(len(segments), width)
    ends = np.zeros(len(segments), dtype=np.int64)
    np.minimum.at(starts, row_idx[in_later_doc], shifts[in_later_doc])
    np.maximum.at(ends, row_idx[in_later_doc], (shifts + lengths)[in_later_doc])
    location_cols = {name: segments[name] for name in ("doc_id", "starts")}
    return pa.record_batch(
        location_cols | {"shift": starts, "length": ends - starts}
    ).filter(ends > 0)


def _remove_spans(
    texts: pa.Array, spans: pa.Array, whole_characters: bool
) -> pa.StructArray:
    """Remove the spans from each text, and return the remaining bytes and the merged spans."""
    data, offsets = get_bytes_and_offsets(texts)
    text_idx = lengths_to_row_indices(spans.value_lengths().to_numpy())
    flat_spans = spans.flatten()
    starts = offsets[text_idx] + flat_spans.field("start").to_numpy()
    ends = starts + flat_spans.field("length").to_numpy()
    if whole_characters:
        # A UTF-8 character has up to three continuation bytes of the form 10xxxxxx.
        is_continuation = np.append(data >> 6 == 0b10, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    starts, ends = np.sort(starts), np.sort(ends)
    cumulative_gaps = lengths_to_offsets(starts[1:] > ends[:-1])[: len(starts)]
    run_starts, run_lengths = find_runs(text_idx, cumulative_gaps)
    text_idx = text_idx[run_starts]
    starts = starts[run_starts]
    ends = ends[run_starts + run_lengths - 1]

    interval_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    removed_lengths = np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64)
    relative_starts = starts - offsets[text_idx]
    merged_spans = pa.StructArray.from_arrays(
        [relative_starts, ends - starts], ["start", "length"]
    )
    kept_bytes = to_binary_array(data[keep_mask], np.diff(offsets) - removed_lengths)
    removed_spans = to_list_array(
        merged_spans, np.bincount(text_idx, minlength=len(texts))
    )
    return pa.StructArray.from_arrays([kept_bytes, removed_spans], ["kept", "removed"])
