"""Read WARC archives, and write web pages to WARC 1.1 with payload deduplication."""

import gzip
import re
import string
from datetime import UTC, datetime
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha1,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from leadline.functions.columns import ColumnOrName
from leadline.llm.corpus import staged, unpack_row, pack_row
from leadline.llm.warc_chain import (
    BLANK_LINE,
    SPLIT_BYTES,
    CorruptArchiveError,
    Chains,
    content_length,
    extract_header_block,
)
from leadline.operators.dedup import first_by_key
from leadline.operators.lookup import MAX_BROADCAST_KEYS, lookup_join
from leadline.operators.records import union
from leadline.sources.files import Location

# The WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "WARC-Page-ID"
NO_URL = "about:invalid"

# The base32 alphabets used by Spark and by RFC 4648.
SPARK_BASE32 = string.digits + string.ascii_uppercase[:22]
STANDARD_BASE32 = string.ascii_uppercase + "234567"

# SHA-1 collisions can be crafted, so the deduplication key includes a second hash.
CONTENT = ["check", "digest", "size"]
PRECEDENCE = ["is_unnamed", "page_id", "uri"]

GZIP_LEVEL = 6

# A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB.
MEMBER_END = b"\0"


def base32_sha1(payload: ColumnOrName) -> Column:
    """Return the payload's SHA-1 digest in WARC format: 32 uppercase base32 characters."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    base32_chunks = transform(
        hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")
    )
    return translate(array_join(base32_chunks, ""), SPARK_BASE32, STANDARD_BASE32)


def extract_header(name: str, headers: ColumnOrName = "headers") -> Column:
    """Return the first value of a header (case-insensitive), or null if it is missing or empty."""
    pattern = rf"(?i)\r\n{re.escape(name)}:((?:[^\r\n]*+\r\n(?=[ \t]))*+[^\r\n]*)"
    unfolded = regexp_replace(regexp_extract(headers, pattern, 1), r"\r\n[ \t]+", " ")
    return nullif(btrim(unfolded, lit(" \t")), lit(""))


def digest_matches() -> Column:
    """Check whether a record's ``payload`` matches its declared SHA-1 digest (base32 or hex).

    Detects corruption that leaves the lengths intact. Returns null if the record declares no
    SHA-1 digest or does not contain its full payload (a revisit or a segment).
    """
    expected = regexp_extract(
        extract_header("WARC-Payload-Digest"), r"(?i)\Asha-?1:(\w+)\z", 1
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    is_verifiable = (
        (expected != "") & ~is_revisit & extract_header("WARC-Segment-Number").isNull()
    )
    actual = when(F.length(expected) == 40, sha1("payload")).otherwise(
        base32_sha1("payload")
    )
    return when(is_verifiable, upper(expected) == upper(actual))


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression: Literal["none", "gzip"] = "none",
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a ``response``, and the rest become ``revisit`` records that reference it and have no payload.
    Null ids sort last, and ties are broken by url. Every row gets a record, including duplicates.
    Null html is written as empty, a null or empty url becomes ``about:invalid``, and whitespace in
    a url is percent-encoded. Payloads may contain arbitrary bytes of any length. Other columns are
    ignored. Empty input produces an archive with no records.

    ``gzip`` compresses each record separately, so a reader can seek to any record.
    """
    if compression not in ("none", "gzip"):
        raise ValueError(f"archives cannot be compressed with {compression}")
    captures = _build_captures(pages)
    digests = staged(captures.drop("payload"))
    duplicate_groups = staged(
        digests.filter(col("size") >= min_revisit_bytes)
        .groupBy(*CONTENT)
        .agg(F.min(struct(*PRECEDENCE)).alias("first"), count("*").alias("pages"))
        .filter("pages > 1")
    )
    records = union(
        _select_responses(captures, duplicate_groups, min_revisit_bytes),
        _select_revisits(digests, duplicate_groups),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    text = _format_record(date)
    line_sep = BLANK_LINE
    suffix = ".warc"
    if compression == "gzip":
        text = arrow_udf(_to_truncated_gzip_members, "binary")(
            text.cast("binary")
        ).cast("string")
        line_sep, suffix = MEMBER_END.decode(), ".warc.gz"
    records.select(text).write.text(path, "none", lineSep=line_sep)

    output_dir = Location(pages.sparkSession, path)
    for name in output_dir.names():
        if name.startswith("part-"):
            (output_dir / name).rename(output_dir / name.replace(".txt", suffix))


def read_warc(
    spark: SparkSession, path: str, strict: bool = True, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the WARC 1.0 and 1.1 files under ``path``, splitting uncompressed files across tasks.

    Returns ``file``, ``record_type``, ``record_id``, ``target_uri``, ``refers_to``, all ``headers``
    (see :func:`extract_header`) and the binary ``payload``. For HTTP messages, the headers go to
    ``http_headers`` and the body is left undecoded. Files named ``*.gz`` are decompressed.

    A record is valid if it is reachable through the record chain from the start of the file and
    ends at the next magic string or at EOF. For a truncated or corrupt file, a ``strict`` read
    raises :class:`CorruptArchiveError`; otherwise the records before the corruption are returned.
    """
    chains = Chains.verify(spark, path, split_bytes)
    if strict and (corrupt := chains.breaks().first()):
        raise CorruptArchiveError(
            f"no whole record at offset {corrupt.offset} of {corrupt.file}"
        )

    headers, block = col("headers"), col("block")
    is_http = lower(extract_header("Content-Type")).startswith("application/http")
    records = (
        chains.records()
        .withColumn("headers", extract_header_block(col("value")))
        .withColumn(
            "block", _extract_body(col("value"), headers, content_length(headers))
        )
        .withColumn("http_headers", when(is_http, extract_header_block(block)))
        .select(
            "file",
            extract_header("WARC-Type").alias("record_type"),
            extract_header("WARC-Record-ID").alias("record_id"),
            extract_header("WARC-Target-URI").alias("target_uri"),
            extract_header("WARC-Refers-To").alias("refers_to"),
            make_valid_utf8(headers).alias("headers"),
            make_valid_utf8("http_headers").alias("http_headers"),
            coalesce(_extract_body(block, col("http_headers")), block).alias("payload"),
        )
    )
    # The files were read in a separate session. A union uses the session of its left side,
    # so this rebinds the result to the caller's session.
    return spark.createDataFrame([], records.schema).limit(0).union(records)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that stores each row's payload.

    Non-revisit records resolve to themselves, and revisits with a missing target resolve to null.
    Originals are deduplicated by record id. An existing ``original`` column is replaced.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    row = pack_row(records).alias("row")
    original = struct(*columns).alias("original")
    non_revisits = records.filter(~is_revisit)
    originals = non_revisits.groupBy(col("record_id").alias("target")).agg(
        F.min(struct(*columns)).alias("original")
    )
    target = col("refers_to").alias("target")
    revisits = records.filter(is_revisit).select(row, "record_id", target)
    resolved = lookup_join(
        revisits, originals, ["target"], "left", spread_by="record_id"
    )
    combined = non_revisits.select(row, original).union(
        resolved.select("row", "original")
    )
    return unpack_row(combined, "row", "original")


def _build_captures(pages: DataFrame) -> DataFrame:
    uri = coalesce(nullif("url", lit("")), lit(NO_URL))
    for char in string.whitespace:
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    captures = pages.select(
        isnull("page_id").alias("is_unnamed"),
        col("page_id").cast("long"),
        uri.alias("uri"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    key_exprs = (
        xxhash64("payload"),
        base32_sha1("payload"),
        F.length("payload").cast("long"),
    )
    return captures.withColumns(dict(zip(CONTENT, key_exprs)))


def _select_responses(
    captures: DataFrame, duplicate_groups: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Return the first capture of each payload. Each task shuffles at most one copy per payload.

    If few payloads are duplicated, their hashes are broadcast so the rest can skip the shuffle.
    """
    captures = captures.withColumn("copy", lit(1))
    num_groups = duplicate_groups.count()
    if not num_groups:
        return captures
    needs_dedup = col("size") >= min_revisit_bytes
    if num_groups <= MAX_BROADCAST_KEYS:
        duplicate_hashes = (
            duplicate_groups.select("check")
            .distinct()
            .withColumn("is_shared", lit(True))
        )
        captures = captures.join(broadcast(duplicate_hashes), "check", "left")
        needs_dedup &= isnotnull("is_shared")
    deduplicated = first_by_key(captures.filter(needs_dedup), CONTENT, PRECEDENCE)
    return union(captures.filter(~needs_dedup), deduplicated)


def _select_revisits(digests: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Return duplicates with their payload's ``first`` capture. ``copy`` numbers identical rows."""
    capture_counts = digests.groupBy(*CONTENT, *PRECEDENCE).count()
    capture_counts = capture_counts.withColumn("capture", struct(*PRECEDENCE))
    copies = lookup_join(capture_counts, duplicate_groups, CONTENT, spread_by="capture")
    copies = copies.withColumn("copy", explode(sequence(lit(1), "count")))
    return copies.filter("copy > 1 OR NOT capture <=> first")


def _format_record(date: str) -> Column:
    """Serialise a WARC record without its trailing blank line, omitting null headers."""

    def format_header(name: str, value: Column | str) -> Column:
        return concat(lit(f"{name}: "), lit(value).cast("string"))

    def build_record_id(*capture_cols: Column | str) -> Column:
        record_key = concat_ws(" ", lit(date), "digest", *capture_cols)
        pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        uuid_template = "<urn:uuid:$1-$2-3$3-8$4-$5>"
        return regexp_replace(md5(record_key), pattern, uuid_template)

    is_revisit = isnotnull("first")
    http_headers = concat(
        lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        format_header("Content-Length", col("size")),
        lit(BLANK_LINE),
    )
    revisit_headers = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To": build_record_id("first.uri", lit(1), "first.page_id"),
        "WARC-Refers-To-Target-URI": col("first.uri"),
        "WARC-Refers-To-Date": lit(date),
    }
    body = coalesce(col("payload").cast("string"), lit(""))
    warc_headers = concat_ws(
        "\r\n",
        lit("WARC/1.1"),
        format_header("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        format_header("WARC-Record-ID", build_record_id("uri", "copy", "page_id")),
        format_header("WARC-Date", date),
        format_header("WARC-Target-URI", col("uri")),
        format_header(PAGE_ID_FIELD, col("page_id")),
        *(
            format_header(name, when(is_revisit, value))
            for name, value in revisit_headers.items()
        ),
        format_header("WARC-Payload-Digest", concat(lit("sha1:"), "digest")),
        format_header("Content-Type", "application/http; msgtype=response"),
        format_header(
            "Content-Length", octet_length(http_headers) + octet_length(body)
        ),
    )
    return concat(warc_headers, lit(BLANK_LINE), http_headers, body)


def _to_truncated_gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record and strip the last byte, which Spark writes back as the line separator.

    If a member does not end in ``MEMBER_END``, an empty member is appended first.
    """

    def compress_and_truncate(record: pa.Scalar) -> bytes:
        member = gzip.compress(
            record.as_py() + BLANK_LINE.encode(), GZIP_LEVEL, mtime=0
        )
        if not member.endswith(MEMBER_END):
            member += gzip.compress(b"", mtime=0)
        return member.removesuffix(MEMBER_END)

    return pa.array(map(compress_and_truncate, records), pa.binary())


def _extract_body(
    message: Column, head: Column, length: Column | None = None
) -> Column:
    """Return the bytes after the header block and its blank line, up to ``length`` if given."""
    start = octet_length(head) + len(BLANK_LINE) + 1
    return substr(
        message.cast("binary"), start, None if length is None else length.cast("int")
    )
