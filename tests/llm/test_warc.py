"""Tests for WARC round trips and corruption recovery. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime
from itertools import accumulate, islice, pairwise, repeat

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, length, lit

from farelake.llm import queries
from farelake.llm.sql import WARC_ROUND_TRIP
from farelake.llm.warc import (
    extract_page_id,
    read_archives,
    restore_pages,
    parse_archive,
    write_archives,
)
from tests.compare import assert_same_rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, run_corpus_sql, pages, random_text


def record(number, block=None, **overrides):
    """Build a raw WARC record as a third-party crawler might write it."""
    block = block or random_text(number, 60).encode()
    fields = {
        "WARC-Type": "resource",
        "warc-record-id": f"<urn:test:{number}>",
        "WARC-Date": "2026-03-01T00:00:00Z",
        "X-Note": "folded\r\n over two lines",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
        **overrides,
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.0\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def outcome(archive, **limits):
    rows = parse_archive([archive], **limits)
    return [row.get("problem") or int(row["record_id"][10:-1]) for row in rows]


def test_round_trip_preserves_all_pages(spark, source_dir):
    expected = run_corpus_sql(WARC_ROUND_TRIP, source_dir)
    assert_same_rows(queries.warc_round_trip(spark, source_dir), expected)


def test_payloads_round_trip_exactly_through_standard_gzip_files(spark, tmp_path):
    bodies = [*EDGE_CASE_TEXTS, record(1).decode(), "\r\n\r\n", "x" * (1 << 24)]
    urls = [
        None,
        "http://a.test/é b\r\nWARC-Type: x",
        *["http://%20/WARC/1.1"] * len(bodies),
    ]
    archive_dir = tmp_path / "archives"
    captured_at = datetime(2026, 3, 1, tzinfo=UTC)
    write_archives(pages(spark, list(zip(urls, bodies))), str(archive_dir), captured_at)
    records_df = read_archives(spark, str(archive_dir)).withColumn(
        "page", extract_page_id(col("record_id"))
    )
    expected = [(n, (body or "").encode(), None) for n, body in enumerate(bodies)]
    assert values(records_df, "page", "payload", "problem") == expected
    assert values(
        records_df.filter("page < 3"), "page", "target_uri", "captured_at"
    ) == [
        (0, "about:blank", "2026-03-01T00:00:00Z"),
        (1, "http://a.test/%C3%A9%20b%0D%0AWARC-Type:%20x", "2026-03-01T00:00:00Z"),
        (2, "http://%20/WARC/1.1", "2026-03-01T00:00:00Z"),
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == len(bodies)
    assert (
        b"Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(b"one").digest())
        in decompressed
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages(spark, []), str(archive_dir))


@pytest.mark.usefixtures("both_plans")
def test_duplicates_at_size_threshold_become_revisits_of_max_page_id(spark, tmp_path):
    large_body, small_body = "é" * 500, "x" * 999
    ids = [*range(-20, 20), 19, None, 30, 31]
    pages_df = pages(spark, [(None, large_body)] * 42 + [(None, small_body)] * 2, ids)
    write_archives(pages_df.withColumn("digest", lit(1)), f"{tmp_path}/archives")
    records_df = read_archives(spark, f"{tmp_path}/archives")
    size_cols = ["payload_bytes", length("payload")]
    grouped = records_df.groupBy(
        "record_type", extract_page_id(records_df.refers_to), *size_cols
    )
    assert values(grouped.count()) == [
        ("response", None, 999, 999, 2),
        ("response", None, 1000, 1000, 2),
        ("revisit", 19, 1000, 0, 40),
    ]
    assert (
        values(
            records_df.select("refers_to")
            .dropna()
            .subtract(records_df.select("record_id"))
        )
        == []
    )


def test_preserves_non_utf8_bytes(spark, tmp_path):
    latin1_col = lit(b"caf\xe9").cast("string")
    pages_df = pages(spark, [(None, None)]).withColumns(
        {"url": latin1_col, "html": latin1_col}
    )
    write_archives(pages_df, f"{tmp_path}/archives")
    records_df = read_archives(spark, f"{tmp_path}/archives")
    assert values(records_df, "target_uri", "payload") == [("caf%E9", b"caf\xe9")]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(pages(spark, []), f"{tmp_path}/archives")
    records_df = read_archives(spark, f"{tmp_path}/archives")
    assert records_df.isEmpty() and restore_pages(records_df).isEmpty()


@pytest.mark.usefixtures("both_plans")
def test_restores_revisit_payloads_unless_response_is_missing(spark, tmp_path):
    bodies = [random_text(1, 300)] * 20 + [random_text(2, 300)] * 3 + ["é", ""]
    crawl = [(f"http://a.test/{page_id}", body) for page_id, body in enumerate(bodies)]
    expected = [(page_id, *page) for page_id, page in enumerate(crawl)]
    write_archives(pages(spark, crawl), f"{tmp_path}/sound")
    records_df = read_archives(spark, f"{tmp_path}/sound")
    assert values(restore_pages(records_df.union(records_df))) == sorted(2 * expected)

    archive = b"".join(file.read_bytes() for file in tmp_path.glob("sound/*.warc.gz"))
    (offset,) = (
        row["offset"] + 50
        for row in parse_archive([archive])
        if ":22:" in row["record_id"]
    )
    (tmp_path / "cut.warc.gz").write_bytes(archive[:offset] + archive[offset + 50 :])
    expected[20:23] = [(page_id, url, None) for page_id, url, _ in expected[20:22]]
    assert (
        values(restore_pages(read_archives(spark, f"{tmp_path}/cut.warc.gz")))
        == expected
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize(
    "damaged, problem",
    [
        (b"junk WARC/1.0\r\n \x1f\x8b\x08 junk", "no record header"),
        (record(2)[:25], "no record header"),
        (record(2, **{"WARC-Date": None}), "missing or malformed field"),
        (record(2, **{"Content-Length": "-1"}), "missing or malformed field"),
        (record(2, **{"WARC-Block-Digest": "sha1:é"}), "missing or malformed field"),
        (record(2, **{"Content-Length": 10**15}), "wrong content length"),
        (record(2)[:-50], "wrong content length"),
        (record(2)[:-9] + b"?" + record(2)[-8:], "wrong block digest"),
        (
            record(2, **{"WARC-Payload-Digest": "sha1:" + "A" * 32}),
            "wrong payload digest",
        ),
    ],
    ids=range(9),
)
def test_each_check_quarantines_only_the_corrupt_record(pack, damaged, problem):
    archive = b"".join(map(pack, [record(1), damaged, record(3)]))
    assert outcome(archive) == [1, problem, 3]
    assert list(parse_archive([archive]))[1]["payload"] == damaged


def test_handles_invalid_gzip_members_and_single_member_archives():
    first, second, third = (gzip.compress(record(number)) for number in (1, 2, 3))
    assert outcome(first + second[:-8] + bytes(8) + third) == [
        1,
        "corrupt gzip member",
        3,
    ]
    assert outcome(first + second[:40]) == [1, "truncated gzip member"]
    gzip_bomb = gzip.compress(bytes(10**6))
    assert outcome(gzip_bomb + third, max_member_bytes=10**5) == [
        "oversized gzip member",
        3,
    ]
    assert outcome(gzip.compress(record(1) + b"junk" + record(2))) == [
        1,
        "no record header",
        2,
    ]
    assert outcome(b"") == []


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_recovers_intact_records_and_accounts_for_all_bytes_after_random_corruption(
    pack,
):
    rng = random.Random(6)
    for _ in range(100):
        records = [pack(record(number)) for number in range(12)]
        corrupt_ids = rng.sample(range(12), 4)
        for number in corrupt_ids:
            start, end = sorted(rng.sample(range(len(records[number]) + 1), 2))
            records[number] = (
                records[number][:start] + rng.randbytes(9) + records[number][end:]
            )
        archive = b"".join(records)
        rows = list(parse_archive([archive]))
        assert set(range(12)) - set(corrupt_ids) <= set(outcome(archive))
        end_offsets = list(accumulate(row["length"] for row in rows))
        assert [row["offset"] for row in rows] + [len(archive)] == [0, *end_offsets]
        boundaries = [0, *sorted(rng.sample(range(len(archive)), 30)), len(archive)]
        assert (
            list(
                parse_archive(archive[start:end] for start, end in pairwise(boundaries))
            )
            == rows
        )


@pytest.mark.parametrize("pack", [bytes, lambda data: gzip.compress(data, 0)])
def test_embedded_record_stays_in_payload_for_any_chunk_boundary(pack):
    archive = pack(record(1, record(2) + b"and so on")) + pack(record(3))
    assert outcome(archive) == [1, 3]
    rows = list(parse_archive([archive]))
    for boundary in range(len(archive)):
        assert list(parse_archive([archive[:boundary], archive[boundary:]])) == rows


@pytest.mark.parametrize(
    "false_start", [b"a: WARC/1.0\r\n", b"\x1f\x8b\x08\x08" + b"a" * 200]
)
def test_consecutive_false_headers_are_reported_as_one_corrupt_range(false_start):
    archive = record(1) + b"junk" + false_start * 30_000 + record(2)
    assert outcome(archive) == [1, "no record header", 2]


def test_parser_yields_rows_lazily():
    infinite_stream = repeat(gzip.compress(record(1)) + b"junk")
    errors = [row.get("problem") for row in islice(parse_archive(infinite_stream), 4)]
    assert errors == [None, "no record header"] * 2


def test_reads_files_exactly_and_unsplit_regardless_of_name_or_trailing_bytes(
    spark, tmp_path
):
    rng = random.Random(7)
    records = [
        record(number, rng.randbytes(40_000) + b"\n\r\n\r") for number in range(80)
    ]
    uncompressed = b"".join(records)
    compressed = b"".join(map(gzip.compress, records))
    archives = {
        "a.warc.gz": compressed,
        "b.warc.gz": b"\n" + compressed[:-9] + b"\n",
        "c.warc": uncompressed + b"\r",
        "d.warc.open": uncompressed,
        "empty.warc": b"",
    }
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    records_df = read_archives(session, str(tmp_path))
    assert values(records_df, "archive", "offset", "length", "problem") == [
        (f"file:{tmp_path}/{name}", row["offset"], row["length"], row.get("problem"))
        for name, content in archives.items()
        for row in parse_archive([content])
    ]


def test_reports_corrupt_ranges_with_file_and_offset(spark, tmp_path):
    first, second = (gzip.compress(record(number)) for number in (1, 2))
    (tmp_path / "damaged.warc.gz").write_bytes(first + b"junk" + second)
    (tmp_path / "plain.warc").write_bytes(record(3))
    records_df = read_archives(spark, str(tmp_path))
    assert records_df.filter("problem IS NULL").count() == 3
    corrupt_ranges = values(
        records_df.filter("problem IS NOT NULL"),
        "archive",
        "offset",
        "length",
        "payload",
    )
    assert corrupt_ranges == [
        (f"file:{tmp_path}/damaged.warc.gz", len(first), 4, b"junk")
    ]
