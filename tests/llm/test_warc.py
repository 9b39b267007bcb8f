"""Tests that parallel WARC reads match sequential parsing and that pages round-trip.

All pages and records are synthetic, and the corrupt records are intentional.
"""

import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from leadline.llm import queries, queries_sql, warc
from leadline.llm.warc import (
    digest_matches,
    extract_header,
    read_warc,
    resolve_revisits,
    write_warc,
)
from leadline.llm.warc_chain import CorruptArchiveError, Chains
from tests.llm.corpora import create_df, generate_text, add_conflicting_columns
from tests.logs import assert_matches_sql, rows, setting


def record(record_id, block, length=None):
    length = len(block) if length is None else length
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: {record_id}\r\ncontent-length:{length}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records_sequentially(data):
    """Yield the offset, length, header fields and content block of each record."""
    offset = 0
    while offset < len(data):
        block_start = data.index(b"\r\n\r\n", offset) + 4
        version, *lines = data[offset : block_start - 4].decode().split("\r\n")
        fields = {
            name.lower(): value.strip()
            for name, value in (x.split(":", 1) for x in lines)
        }
        block_end = block_start + int(fields["content-length"])
        assert (
            version.startswith("WARC/1.")
            and data[block_end : block_end + 4] == b"\r\n\r\n"
        )
        yield offset, block_end + 4 - offset, fields, data[block_start:block_end]
        offset = block_end + 4


def make_nested_record_archive(seed, num_records):
    """Build an archive whose payloads embed record chains, some of which rejoin the real chain."""
    rng = random.Random(seed)
    inner = record("inner", b"fake")
    blocks = [
        b"",
        b"\n" + inner * 3,
        b"\r\n\r\n" + inner + inner[:-4],
        b"\n" + record("nested", b"\n" + inner),
        b"\n" + record("far", b"", length=10**14),
        b"\n\nWARC/1\nWARC/1.\nWARC/1.",
    ]
    sampled_blocks = (
        rng.choice([rng.choice(blocks), rng.randbytes(700)]) for _ in range(num_records)
    )
    return b"".join(
        record(f"{seed}-{n}", block) for n, block in enumerate(sampled_blocks)
    )


def pages(spark, page_rows):
    return create_df(
        spark, page_rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_ignores_magic_bytes_inside_payloads_across_splits(spark, tmp_path):
    plain_archive = make_nested_record_archive(1, 40)
    archive_to_gzip = make_nested_record_archive(2, 6)
    (tmp_path / "plain.warc").write_bytes(plain_archive)
    members = (
        gzip.compress(archive_to_gzip[offset : offset + size])
        for offset, size, *_ in parse_records_sequentially(archive_to_gzip)
    )
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc").touch()
    expected = [
        *parse_records_sequentially(plain_archive),
        *parse_records_sequentially(archive_to_gzip),
    ]

    records_df = read_warc(spark, str(tmp_path), split_bytes=613)
    assert records_df.sparkSession is spark
    # Simulate a cluster resize between the two scans.
    with setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        actual = rows(records_df, "record_id", "payload")
    assert actual == sorted(
        (fields["warc-record-id"], block) for *_, fields, block in expected
    )


def test_offsets_are_correct_when_magic_bytes_span_splits(spark, tmp_path):
    data = b"".join(record(f"{n:02}", b"\n") for n in range(16))
    (tmp_path / "a.warc").write_bytes(data)
    chains = Chains.verify(spark, str(tmp_path), split_bytes=len(data) // 16 + 1)
    assert rows(chains.offsets(), "offset", "length") == [
        parsed[:2] for parsed in parse_records_sequentially(data)
    ]


def test_corruption_raises_if_strict_and_otherwise_skips_rest_of_file(spark, tmp_path):
    files = {
        "whole": record("a", b"1") + record("b\r\n\tfolded", b"2"),
        "cut_in_block": record("c", b"1")
        + record("lost", b"\n" + record("inner", b"") * 2)[:-9],
        "cut_in_head": record("d", b"1") + record("lost", b"2")[:20],
        "wrong_length": record("e", b"1")
        + record("lost", b"2", length=5)
        + record("lost", b"3"),
        "no_archive": b"some text\n" + record("lost", b"1"),
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    lenient_df = read_warc(spark, str(tmp_path), strict=False)
    assert rows(lenient_df, "record_id") == [
        ("a",),
        ("b folded",),
        ("c",),
        ("d",),
        ("e",),
    ]
    with pytest.raises(
        CorruptArchiveError, match=f"offset {len(record('e', b'1'))} of"
    ):
        read_warc(spark, f"{tmp_path}/wrong_length")


@pytest.mark.parametrize("broadcast_keys, compression", [(1000, "none"), (0, "gzip")])
def test_edge_case_pages_round_trip(
    spark, tmp_path, monkeypatch, broadcast_keys, compression
):
    monkeypatch.setattr(warc, "MAX_BROADCAST_KEYS", broadcast_keys)
    injected_record = "\r\n\r\n" + record("forged", b"").decode()
    page_rows = [
        *((n, f"http://a.test/{n}", "<p>Zoë 🙂</p>") for n in range(40, 20, -1)),
        (None, "http://a.test/", "<p>Zoë 🙂</p>"),
        *[(1, "http://b.test/WARC/1.1", "the same row twice")] * 2,
        (2, None, None),
        (3, "", ""),
        (
            4,
            "http://c.test/ \r\nContent-Length: 0" + injected_record,
            injected_record * 2,
        ),
        (5, "http://d.test/", generate_text("long", 100_000)),
    ]
    pages_df = add_conflicting_columns(
        pages(spark, page_rows), "payload", "digest", "first", "copy"
    )
    write_warc(
        pages_df, f"{tmp_path}/out", min_revisit_bytes=1, compression=compression
    )

    decompress = gzip.decompress if compression == "gzip" else bytes
    archives = (
        decompress(file.read_bytes()) for file in tmp_path.glob("out/part-*.warc*")
    )
    written_records = [
        parsed[2:] for data in archives for parsed in parse_records_sequentially(data)
    ]
    assert len({fields["warc-record-id"] for fields, _ in written_records}) == len(
        page_rows
    )
    header_digests = Counter(
        fields["warc-payload-digest"] for fields, _ in written_records
    )
    assert header_digests == Counter(f"sha1:{digest(html)}" for *_, html in page_rows)
    assert sum("Zoë".encode() in block for _, block in written_records) == 1

    page_id = extract_header(warc.PAGE_ID_FIELD).cast("long")
    records_df = read_warc(spark, f"{tmp_path}/out").withColumn("page_id", page_id)
    actual = resolve_revisits(records_df, "page_id", "payload").collect()
    assert Counter(
        (row.page_id, row.original.payload.decode()) for row in actual
    ) == Counter((page_id, html or "") for page_id, _, html in page_rows)
    revisits = {
        row.page_id: row.original.page_id
        for row in actual
        if row.record_type == "revisit"
    }
    assert revisits == {1: 1} | dict.fromkeys([None, *range(22, 41)], 21)


def test_writes_each_record_as_a_separate_gzip_member(spark, tmp_path):
    texts = [None, "é", "é", "x" * 2**24, *(generate_text(n, 50) for n in range(20))]
    pages_df = pages(
        spark, [(n, "http://a.test/", html) for n, html in enumerate(texts)]
    )
    write_warc(pages_df, f"{tmp_path}/out", compression="gzip")
    page_ids = []
    for file in tmp_path.glob("out/part-*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            if data := decompressor.decompress(remaining):
                ((_, _, fields, _),) = parse_records_sequentially(data)
                page_ids.append(int(fields["warc-page-id"]))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert sorted(page_ids) == list(range(len(texts)))
    digest_checks_df = read_warc(spark, f"{tmp_path}/out").select(
        "record_type", digest_matches()
    )
    assert Counter(rows(digest_checks_df)) == {
        ("response", True): len(texts) - 1,
        ("revisit", None): 1,
    }


def test_digest_check_detects_modified_payload(spark, tmp_path):
    cases = {
        "base32": (f"sha1:{digest('text')}", b"text", True),
        "changed": (f"sha1:{digest('text')}", b"test", False),
        "hex": (f"SHA-1:{hashlib.sha1(b'text').hexdigest()}", b"text", True),
        "other_hash": (f"md5:{hashlib.md5(b'text').hexdigest()}", b"text", None),
        "unstated": ("", b"text", None),
    }
    records = (
        record(f"{name}\r\nWARC-Payload-Digest: {header_digest}", block)
        for name, (header_digest, block, _) in cases.items()
    )
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    digest_checks_df = read_warc(spark, str(tmp_path)).select(
        "record_id", digest_matches()
    )
    assert dict(rows(digest_checks_df)) == {
        name: case[-1] for name, case in cases.items()
    }


def test_sample_pages_match_sql(spark, sample_dir):
    archived_df = queries.archived_pages(spark, sample_dir)
    assert (
        assert_matches_sql(archived_df, queries_sql.ARCHIVED_PAGES_SQL, sample_dir) > 0
    )


def test_revisits_report_length_and_digest_of_original_payload(
    spark, tmp_path, at_scale
):
    texts = {9: "é", 7: "é", 8: "other", 3: "", 2: None}
    pages_df = pages(spark, [(n, "http://a.test/", html) for n, html in texts.items()])
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert rows(queries.archived_pages(spark, str(tmp_path))) == [
        (2, 0, digest(""), "response", None),
        (3, 0, digest(""), "revisit", 2),
        (7, 2, digest("é"), "response", None),
        (8, 5, digest("other"), "response", None),
        (9, 2, digest("é"), "revisit", 7),
    ]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_empty_input_round_trips(spark, tmp_path, compression):
    write_warc(pages(spark, []), f"{tmp_path}/out", compression=compression)
    assert read_warc(spark, f"{tmp_path}/out").collect() == []
