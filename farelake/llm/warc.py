"""A WARC writer for web pages, and a reader that recovers records from corrupt archives.

Archives follow WARC 1.1, with one gzip member per record. File I/O goes through Spark, so any
storage it supports works, and task retries never leave partial archives.
"""

import base64
import gzip
import hashlib
import re
import string
import zlib
from collections.abc import Callable, Generator, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_extract,
    sha1,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.llm.batches import SLICE_BYTES, iter_slices
from farelake.llm.file_streams import iter_files, read_file_chunks
from farelake.operators.joins import lookup_join
from farelake.sources.files import HadoopFileSystem
from farelake.sources.scratch import materialize, release_materialized

RECORD_FIELDS = """
    archive string, offset long, length long, problem string, record_type string, record_id string,
    target_uri string, captured_at string, refers_to string, payload_digest string,
    payload_bytes long, payload binary
"""

MIN_REVISIT_BYTES = 1000
# Records and decompressed gzip members larger than this are quarantined.
MAX_MEMBER_BYTES = 1 << 30

# Defined by the WARC standard.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}

# A field that ends like a version line is also tried as the start of a header. Allow at most
# eight such fields per header to limit how often a line is rescanned.
_FIELD = rb"(?:[\w.-]++:|[ \t])[^\r\n]*+"
_REGULAR_FIELDS = rb"(?:%b(?<!WARC/1\.[01])\r\n)*+" % _FIELD
_HEADER_PATTERN = re.compile(
    rb"%b(%b(?:%b\r\n%b){0,8}+)\r\n"
    % (_VERSION_LINE.pattern, _REGULAR_FIELDS, _FIELD, _REGULAR_FIELDS)
)
_MEMBER_OR_VERSION_LINE = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_COMPRESSION_LEVEL = 4
_INFLATE_CHUNK_BYTES = 1 << 14
# Twice gzip's maximum extra field size, to leave room for a file name and a comment.
_MAX_MEMBER_HEADER_BYTES = 1 << 17
_ARCHIVE_SUFFIXES = (".gz", ".warc")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response, and the
    others become revisits that refer to it and omit the payload. Duplicate rows are all written.
    Null ids rank lowest, null URLs are written as ``about:blank``, and other columns are ignored.
    Each task writes one archive, so archive sizes roughly match the partition sizes of ``pages``.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    originals = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1 AND original IS NOT NULL")
        .drop("copies")
    )
    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(col("original"))
    records = lookup_join(hashed_pages, originals, ["digest"]).select(
        _record_id("page_id").alias("record_id"),
        coalesce("url", lit("about:blank")).cast("binary").alias("url"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        "payload",
    )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["payload"]):
                members = [
                    _compress_record(_build_record(warc_date, **row))
                    for row in batch[row_slice].to_pylist()
                ]
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    # Spark's text writer copies bytes unchanged and appends a separator to every row. Using the
    # member's final byte as the separator produces standard concatenated gzip.
    members = records.mapInArrow(compress_batches, "member binary").select(
        col("member").cast("string")
    )
    members.write.text(output_dir, compression="none", lineSep="\0")
    release_materialized(originals)
    fs = HadoopFileSystem(pages.sparkSession, output_dir)
    for name in fs.names(f"{output_dir}/part-*.txt"):
        fs.rename(
            f"{output_dir}/{name}", f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
        )


def read_archives(
    spark: SparkSession, path: str, max_member_bytes: int = MAX_MEMBER_BYTES
) -> DataFrame:
    """Read gzipped or plain archives under ``path``, one row per record or corrupt byte range.

    A valid record passes the gzip checksum, has the required fields, and matches its declared
    length and digests. After a failure, the reader resumes at the next valid gzip member or record.
    The skipped bytes are quarantined in the ``payload`` of a single row whose ``problem`` names the
    first failed check. ``problem`` is null for valid records.

    ``offset`` and ``length`` locate a row in its file; rows inside a valid gzip member use the
    member's values. ``payload`` excludes the HTTP header. ``payload_digest`` (hex) and
    ``payload_bytes`` describe the full payload, even for revisits. Empty files produce no rows.

    Archives named ``*.gz`` or ``*.warc`` are streamed, so task memory scales with the largest
    member or corrupt range rather than the file size. Other files are loaded fully into memory.
    """
    schema = StructType.fromDDL(RECORD_FIELDS)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, chunks in iter_files(batches):
            rows = parse_archive(chunks, max_member_bytes)
            for row_batch in _batch_rows({**row, "archive": archive} for row in rows):
                yield pa.RecordBatch.from_pylist(row_batch, arrow_schema)

    return read_file_chunks(spark, path, _ARCHIVE_SUFFIXES).mapInArrow(
        parse_batches, schema
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` per response and revisit from ``read_archives``.

    A revisit takes the payload of any response with the same digest, in any archive. Its ``html``
    is null if all such responses were corrupt. Payloads are decoded as UTF-8, with replacement
    characters for invalid bytes. Records from other crawlers get a null id; quarantined rows and
    other record types are dropped. The archives are read once, and their pages are materialized in
    the shared scratch directory.
    """
    captures = materialize(
        records.where(col("record_type").isin("response", "revisit")).select(
            extract_page_id(col("record_id")).alias("page_id"),
            col("target_uri").alias("url"),
            make_valid_utf8(col("payload").cast("string")).alias("html"),
            col("payload_digest").alias("digest"),
            (col("record_type") == "revisit").alias("is_revisit"),
        )
    )
    responses = captures.where("NOT is_revisit")
    revisits = captures.where("is_revisit")
    revisit_digests = materialize(revisits.select("digest").distinct())
    matched_responses = lookup_join(
        responses.select("digest", "html"), revisit_digests, ["digest"], "inner"
    )
    originals = materialize(matched_responses.dropDuplicates(["digest"]))
    resolved_revisits = lookup_join(revisits.drop("html"), originals, ["digest"])
    return responses.unionByName(resolved_revisits).select("page_id", "url", "html")


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``write_archives``."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def parse_archive(
    chunks: Iterable[bytes], max_member_bytes: int = MAX_MEMBER_BYTES
) -> Iterator[dict]:
    """Yield one archive's records and corrupt byte ranges in order; see ``read_archives``.

    Chunk boundaries may fall anywhere. Only bytes after the last valid record are buffered.
    """
    read_record = partial(_read_record, max_bytes=max_member_bytes)

    def read_member_or_record(
        data: memoryview, start: int
    ) -> tuple[Iterable[dict], int]:
        if data[start : start + len(_GZIP_MAGIC)] != _GZIP_MAGIC:
            return read_record(data, start)
        inflated, end = _inflate(data, start, max_member_bytes)
        return _scan(read_record, _VERSION_LINE, memoryview(inflated)), end

    scan = partial(_scan, read_member_or_record, _MEMBER_OR_VERSION_LINE)
    origin, buffer, remaining = 0, bytearray(), 0
    for chunk in chunks:
        buffer += chunk
        # Unconsumed bytes are rescanned, so wait for the buffer to double to keep the cost linear.
        if len(buffer) >= 2 * remaining:
            consumed = yield from scan(memoryview(buffer), origin, goes_on=True)
            origin, buffer, remaining = (
                origin + consumed,
                buffer[consumed:],
                len(buffer) - consumed,
            )
    yield from scan(memoryview(buffer), origin)


class _CorruptDataError(Exception):
    """The bytes at a given position are not a valid gzip member or record."""


class _TruncatedDataError(_CorruptDataError):
    """A gzip member or record extends past the end of the available data."""


def _scan(
    read: Callable[[memoryview, int], tuple[Iterable[dict], int]],
    candidates: re.Pattern,
    data: memoryview,
    origin: int = 0,
    goes_on: bool = False,
) -> Generator[dict, None, int]:
    """Read members or records in order, resuming at the next valid candidate after a failure.

    ``origin`` is the file offset of ``data``. ``goes_on`` means more data follows, in which case
    the scan stops where further bytes could change the result. Returns the end position of the last
    valid member or record.
    """

    def byte_range(start: int, end: int) -> dict:
        return {"offset": origin + start, "length": end - start}

    def build_quarantine_row(end: int) -> dict:
        skipped = bytes(data[last_valid_end:end])
        return {
            **byte_range(last_valid_end, end),
            "problem": problem,
            "payload": skipped,
        }

    position, last_valid_end, problem = 0, 0, None
    while position < len(data):
        try:
            rows, end = read(data, position)
        except _CorruptDataError as error:
            if goes_on and isinstance(error, _TruncatedDataError):
                break
            problem = problem or str(error)
            candidate = candidates.search(data, position + 1)
            position = candidate.start() if candidate else len(data)
            continue
        if problem:
            yield build_quarantine_row(position)
        yield from ({**row, **byte_range(position, end)} for row in rows)
        position, last_valid_end, problem = end, end, None
    if problem and not goes_on:
        yield build_quarantine_row(len(data))
    return last_valid_end


def _inflate(data: memoryview, start: int, max_bytes: int) -> tuple[bytearray, int]:
    """Decompress the gzip member at ``start`` and return its content and end position."""
    inflater = zlib.decompressobj(wbits=31)
    inflated = bytearray()
    position = start
    while not inflater.eof:
        if not inflated and position - start > _MAX_MEMBER_HEADER_BYTES:
            raise _CorruptDataError("corrupt gzip member")
        chunk = data[position : position + _INFLATE_CHUNK_BYTES]
        if not chunk:
            raise _TruncatedDataError("truncated gzip member")
        try:
            inflated += inflater.decompress(chunk)
        except zlib.error as error:
            raise _CorruptDataError("corrupt gzip member") from error
        if len(inflated) > max_bytes:
            raise _CorruptDataError("oversized gzip member")
        position += len(chunk)
    return inflated, position - len(inflater.unused_data)


def _read_record(
    data: memoryview, start: int, max_bytes: int
) -> tuple[list[dict], int]:
    """Parse the uncompressed record at ``start`` and return it with its end position."""
    header_match = _HEADER_PATTERN.match(data, start)
    if not header_match or _has_overlapping_header(header_match[1]):
        raise _CorruptDataError("no record header")
    fields = _parse_header_fields(header_match[1])
    length = _parse_unsigned_int(fields.get("content-length"))
    if length is None or not _REQUIRED_FIELDS <= fields.keys():
        raise _CorruptDataError("missing or malformed field")
    end = header_match.end() + length
    if length <= max_bytes and end + len(_BLANK_LINE) > len(data):
        raise _TruncatedDataError("wrong content length")
    if length > max_bytes or data[end : end + len(_BLANK_LINE)] != _BLANK_LINE:
        raise _CorruptDataError("wrong content length")
    payload = bytes(data[header_match.end() : end])
    http_header = b""
    _verify_digest(payload, fields.get("warc-block-digest"), "block")

    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    size = len(payload)
    digest = fields.get("warc-payload-digest")
    if fields["warc-type"] == "revisit" or {
        "warc-truncated",
        "warc-segment-number",
    } & set(fields):
        size = _parse_unsigned_int(
            _parse_header_fields(http_header).get("content-length")
        )
    else:
        _verify_digest(payload, digest, "payload")
        digest = digest or _labelled_digest(payload)
    record = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "target_uri": fields.get("warc-target-uri"),
        "captured_at": fields["warc-date"],
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": _parse_digest(digest)[1],
        "payload_bytes": size,
        "payload": payload,
    }
    return [record], end + len(_BLANK_LINE)


def _has_overlapping_header(header: bytes) -> bool:
    """Return whether a header is truncated and ends with the next record's complete header."""
    *preceding, last = _VERSION_LINE.split(header)
    return bool(preceding) and _REQUIRED_FIELDS <= _parse_header_fields(last).keys()


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n"))
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_unsigned_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"[0-9]{1,18}", text) else None


def _parse_digest(labelled_digest: str | None) -> tuple[str | None, str | None]:
    """Parse a base32 or hex digest into (algorithm, hex value); both None for unknown algorithms."""
    algorithm, _, value = (labelled_digest or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None, None
    try:
        is_hex = len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size
        padded = value + "=" * (-len(value) % 8)
        return (
            algorithm,
            (bytes.fromhex(value) if is_hex else base64.b32decode(padded, True)).hex(),
        )
    except ValueError as error:
        raise _CorruptDataError("missing or malformed field") from error


def _verify_digest(
    content: bytes, labelled_digest: str | None, digest_type: str
) -> None:
    algorithm, expected = _parse_digest(labelled_digest)
    if algorithm and hashlib.new(algorithm, content).hexdigest() != expected:
        raise _CorruptDataError(f"wrong {digest_type} digest")


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(
            len(value) for value in row.values() if isinstance(value, (str, bytes))
        )
        if size >= SLICE_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _record_id(id_column: str) -> Column:
    page_id = coalesce(col(id_column).cast("string"), lit(""))
    return concat(lit("<urn:page:"), page_id, lit(":"), "digest", lit(">"))


def _labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _build_header(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _build_record(
    warc_date: str, record_id: str, url: bytes, refers_to: str | None, payload: bytes
) -> bytes:
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if refers_to else payload
    )
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url, safe=string.punctuation),
        **(
            {"WARC-Refers-To": refers_to, "WARC-Profile": _REVISIT_PROFILE}
            if refers_to
            else {}
        ),
        "WARC-Payload-Digest": _labelled_digest(payload),
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _build_header("WARC/1.1", fields) + block + _BLANK_LINE


def _compress_record(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte.

    A member ends with the most significant byte of its uncompressed size, which is zero below
    16 MiB. Larger records are followed by an empty member, which readers skip.
    """
    member = gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
