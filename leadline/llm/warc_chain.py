"""Find WARC record boundaries in parallel, even when payloads contain nested WARC records.

WARC files have no index, so a task that starts mid-file cannot distinguish a record from the same
bytes inside a payload. Every line starting with the magic string is therefore a *candidate*, whose
header gives the offset of its successor. The actual records are the candidates reachable through
this chain from offset 0. Pointer jumping finds them in O(log n) joins for a chain of length n.

Adjacent linked candidates are first merged into *runs*, so a typical file has only one link per
split. Only built-in Spark readers and functions are used, so this works on any file system.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    octet_length,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    when,
)

from leadline.llm.corpus import filter_by_ids, staged
from leadline.operators.lookup import asof_join

MAGIC = "WARC/1."
SEPARATOR = f"\n{MAGIC}"
BLANK_LINE = "\r\n\r\n"
CONTENT_LENGTH_PATTERN = r"(?i)\r\nContent-Length:[ \t]*([0-9]{1,15})[ \t]*(?:\r\n|\z)"

SPLIT_BYTES = 2**25


class CorruptArchiveError(ValueError):
    """Raised when a file's record chain breaks before the end of the file."""


@dataclass(frozen=True)
class Chains:
    """File fragments between magic strings (``stretches``) and their status (``candidates``).

    Both DataFrames are keyed by ``place``. Only ``candidates``, which holds just metadata, is
    materialised.
    """

    stretches: DataFrame
    candidates: DataFrame

    @classmethod
    def verify(
        cls, spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
    ) -> "Chains":
        """Traverse the record chain of each file under ``path``, in splits of about ``split_bytes``."""
        fragments = _read_fragments(spark, path, split_bytes)
        offsets = staged(_with_offsets(staged(_measure_fragments(fragments))))
        run_entries = _resolve_entry_offsets(staged(_link_runs(offsets))).select(
            "file", "run", "entry", "dead_end"
        )
        candidates = offsets.join(run_entries, ["file", "run"]).selectExpr(
            "file",
            "place",
            "offset",
            "successor",
            "(offset >= entry AND offset = dead_end) <=> true AS is_broken",
            "(offset >= entry) <=> true AND NOT is_broken AS is_record",
            "is_record AND successor <= following AS is_whole_record",
        )
        return cls(fragments, staged(candidates))

    def offsets(self) -> DataFrame:
        """Return each record's ``file``, ``offset`` and ``length``, in uncompressed bytes."""
        records = self.candidates.filter("is_record")
        return records.selectExpr("file", "offset", "successor - offset AS length")

    def breaks(self) -> DataFrame:
        """Return the ``file`` and ``offset`` where a chain has a missing header or invalid successor."""
        return self.candidates.filter("is_broken").select("file", "offset")

    def records(self) -> DataFrame:
        """Return each record's ``file`` and raw ``value``, which starts within its version line.

        Only records that contain the magic string are shuffled, to reassemble their fragments.
        """
        incomplete = self.candidates.filter("NOT is_whole_record")
        if incomplete.isEmpty():
            return self.stretches.select("file", "value")
        record_starts = incomplete.filter("is_record").select(
            "file", "offset", "place", "successor"
        )
        fragment_offsets = incomplete.select("file", "offset", "place")
        fragment_to_record = staged(
            asof_join(fragment_offsets, record_starts, ["file"], "owner", ["offset"])
            .filter("offset < owner.successor")
            .selectExpr("place", "owner.place AS record")
        )
        sorted_fragments = sort_array(collect_list(struct("place", "value")))
        reassembled = (
            filter_by_ids(self.stretches, fragment_to_record.select("place"), "semi")
            .join(fragment_to_record, "place")
            .groupBy("file", "record")
            .agg(array_join(sorted_fragments["value"], SEPARATOR).alias("value"))
        )
        complete = filter_by_ids(self.stretches, incomplete.select("place"), "anti")
        return complete.select("file", "value").union(reassembled.drop("record"))


def extract_header_block(message: Column) -> Column:
    """Return the header block of a WARC record or HTTP message. The body may be arbitrary bytes."""
    return substring_index(message.cast("string"), BLANK_LINE, 1)


def content_length(headers: Column) -> Column:
    return regexp_extract(headers, CONTENT_LENGTH_PATTERN, 1).try_cast("long")


def _read_fragments(spark: SparkSession, path: str, split_bytes: int) -> DataFrame:
    """Read the fragments between separators, with a ``place`` id that is stable across scans.

    Spark derives the split size from the current core count, which changes when an executor is
    lost. The files are therefore read in a separate session with a fixed split size.
    """
    reader_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if not key.startswith("spark.") or spark.conf.isModifiable(key):
            reader_session.conf.set(key, value)
    reader_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    reader_session.conf.set("spark.sql.files.minPartitionNum", 1)
    return reader_session.read.text(
        path, lineSep=SEPARATOR, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value",
    )


def _measure_fragments(fragments: DataFrame) -> DataFrame:
    """Compute each fragment's ``size`` (with separator) and declared record length (``reach``)."""
    headers = col("head")
    return fragments.withColumn("head", extract_header_block(col("value"))).select(
        "file",
        "split",
        "place",
        (octet_length("value").cast("long") + len(SEPARATOR)).alias("size"),
        (content_length(headers) + octet_length(headers) + 2 * len(BLANK_LINE)).alias(
            "reach"
        ),
        headers.rlike(rf"\A\Q{MAGIC}\E[0-9]\r\n").alias("can_open_file"),
        headers.rlike(r"\A[0-9]\r\n").alias("can_follow_magic"),
    )


def _with_offsets(fragment_sizes: DataFrame) -> DataFrame:
    """Compute each candidate's ``offset``, declared ``successor`` and ``following`` candidate offset.

    A ``run`` is identified by the offset of its first candidate and never crosses a split boundary.
    """
    file_window = Window.partitionBy("file")
    splits = (
        fragment_sizes.groupBy("file", "split")
        .agg(F.sum("size").alias("size"))
        .select(
            "file",
            "split",
            (F.sum("size").over(file_window.orderBy("split")) - col("size")).alias(
                "base"
            ),
            (F.sum("size").over(file_window) - len(SEPARATOR)).alias("file_size"),
        )
    )
    split_window = Window.partitionBy("file", "split").orderBy("place")
    start = col("base") + F.sum("size").over(split_window) - col("size")
    offsets = fragment_sizes.join(splits, ["file", "split"]).withColumn("start", start)
    offsets = offsets.withColumns(
        {
            "offset": expr(f"greatest(start - {len(MAGIC)}, 0)"),
            "following": expr(f"start + size - {len(MAGIC)}"),
            "successor": expr(
                "if(if(start = 0, can_open_file, can_follow_magic), start + reach, NULL)"
            ),
        }
    )
    continues_run = lag("successor").over(split_window).eqNullSafe(col("offset"))
    offsets = offsets.withColumn("opens_run", when(~continues_run, col("offset")))
    run = F.max("opens_run").over(split_window).alias("run")
    return offsets.select(
        "file", "file_size", "place", "offset", "successor", "following", run
    )


def _link_runs(offsets: DataFrame) -> DataFrame:
    """Compute each run's ``jump`` pointer: the run and offset of its last candidate's successor.

    If the successor is neither a candidate nor EOF, the last candidate is marked as a ``dead_end``.
    """
    last_candidate = F.max(struct("offset", "successor", "file_size")).alias("last")
    run_ends = (
        offsets.groupBy("file", "run")
        .agg(last_candidate)
        .selectExpr("*", "coalesce(last.successor, -1 - run) AS target")
    )
    targets = offsets.selectExpr(
        "file", "offset AS target", "struct(run, offset) AS jump"
    )
    return run_ends.join(targets, ["file", "target"], "left").selectExpr(
        "file",
        "run",
        "if(run = 0, 0L, NULL) AS entry",
        "if(jump IS NULL AND target != last.file_size, last.offset, NULL) AS dead_end",
        "jump",
    )


def _resolve_entry_offsets(links: DataFrame) -> DataFrame:
    """Set the ``entry`` offset of every run reachable from the start of its file.

    After k iterations, each pointer spans 2^k links and the first 2^k runs per chain are resolved.
    """
    while not (
        active_links := links.filter("entry IS NOT NULL AND jump IS NOT NULL")
    ).isEmpty():
        new_entries = active_links.selectExpr(
            "file", "jump.run", "jump.offset AS entered"
        )
        next_hops = links.selectExpr("file", "run AS via", "jump AS onward")
        links = staged(
            links.withColumn("via", coalesce("jump.run", "run"))
            .join(next_hops, ["file", "via"])
            .join(new_entries, ["file", "run"], "left")
            .selectExpr(
                "file",
                "run",
                "coalesce(entry, entered) AS entry",
                "dead_end",
                "onward AS jump",
            )
        )
    return links
