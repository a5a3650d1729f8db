"""Write web pages to WARC archives and read them back, reassembling segmented records.

I/O uses Spark's built-in reader and writer, so any storage backend works and task retries leave no partial output.
A record's segments may span several files and are grouped by origin id on read.
"""

import gzip
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.corpus import empty_if_null
from patronage.llm.salting import salted_left_join
from patronage.llm.warc_format import (
    build_http_response,
    parse_headers,
    parse_records,
    parse_stream,
    extract_record_payload,
    segment_record,
)
from patronage.scratch import materialize_as_parquet
from patronage.sources.files import change_extension, escape_glob

PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets used by Spark's `conv` and by RFC 4648.
SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BYTES_PER_BATCH = 4 << 20
# Row delimiter for streamed files. Every record starts with it, and a split inside a payload is harmless.
SPLIT_DELIMITER = b"WARC/"

Record = tuple[dict[str, str], bytes | None, str | None]
RECORD_SCHEMA = "headers map<string, string>, block binary, problem string"


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-1 digest of a payload in upper-case base 32."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, SPARK_DIGITS, BASE32_DIGITS)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    segment_bytes: int = 8 << 10,
    chunk_bytes: int | None = 4 << 10,
    file_bytes: int = 64 << 20,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of `page_id`, `url` and `html` to `.warc.gz` files in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id (nulls last)
    becomes a response record and the others become revisit records. Blocks longer than `segment_bytes` are
    segmented, so no file holds more than `file_bytes` of block data, regardless of page size.

    Null HTML is treated as empty, the header for a null id or URL is omitted, and line breaks in URLs are
    percent-encoded. Duplicate rows produce duplicate records, and empty input produces an empty archive.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_gzip_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                records = (
                    record
                    for capture in batch[start : start + 256].to_pylist()
                    for record in segment_record(
                        *_build_record(capture, warc_date, chunk_bytes), segment_bytes
                    )
                )
                yield pa.record_batch(
                    {
                        "member": pa.array(
                            map(_gzip_without_last_byte, records), pa.binary()
                        )
                    }
                )

    archive = _build_captures(pages, min_revisit_bytes).mapInArrow(
        build_gzip_members, "member binary"
    )
    writer = archive.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", max(file_bytes // segment_bytes, 1)).text(
        output_dir, "none", lineSep="\0"
    )
    change_extension(pages.sparkSession, output_dir, ".txt", ".warc.gz")


def read_warc(
    spark: SparkSession, input_dir: str, *, streamed: bool = False
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under a directory, returning one row per record.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `refers_to_record`, `headers` (lower-case keys),
    `payload` (without HTTP headers and chunk framing; null for a revisit) and `problem`. A corrupt record does not
    fail the job: its payload is null, and `problem` is `malformed`, `truncated`, `missing_segment`,
    `conflicting_segments`, `length_mismatch`, `bad_framing` or `digest_mismatch`. Duplicate records are kept.

    By default a task loads one whole file into memory, which suits `write_warc` output. With `streamed`, Spark
    decompresses `.warc.gz` files incrementally, so they can be any size, but corrupt gzip data fails the job.
    """
    files = _read_file_contents(spark, input_dir, streamed)

    def read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _decode_records(_iter_raw_records(batches, segments=False))
        )

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(_iter_raw_records(batches, segments=True))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        return _to_record_batches(
            _decode_records(
                (dict(headers), block, error) for headers, block, error in rows
            )
        )

    # Scan the files twice so that unsegmented records, which are the majority, avoid a shuffle.
    reassembled = _reassemble_segments(
        files.mapInArrow(read_segments, RECORD_SCHEMA)
    ).mapInArrow(decode, RECORD_SCHEMA)
    records = files.mapInArrow(read_unsegmented, RECORD_SCHEMA).unionByName(reassembled)
    return records.select(
        _header("WARC-Record-ID").alias("record_id"),
        _header("WARC-Type").alias("record_type"),
        _header(PAGE_ID_HEADER).try_cast("long").alias("page_id"),
        _header("WARC-Target-URI").alias("url"),
        _header("WARC-Refers-To").alias("refers_to_record"),
        "headers",
        F.col("block").alias("payload"),
        "problem",
    )


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join each revisit to the response it refers to, copying `inherited_cols` and that page's id as `refers_to`.

    Also returns `page_id`, `url`, `record_type` and `problem`, which is `missing_response` for unmatched revisits.
    """
    metadata_cols = ["page_id", "url", "record_type"]
    records = materialize_as_parquet(
        records.select(
            *metadata_cols, "record_id", "refers_to_record", "problem", *inherited_cols
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = records.filter(~is_revisit & F.isnull("problem")).groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    originals = responses.agg(
        F.min(F.struct(F.col("page_id").alias("refers_to"), *inherited_cols)).alias(
            "original"
        )
    )
    error = F.coalesce(
        "problem", F.when(F.isnull("original"), "missing_response")
    ).alias("problem")
    revisits = salted_left_join(
        records.filter(is_revisit), originals, "refers_to_record"
    )
    non_revisits = records.filter(~is_revisit).select(
        *metadata_cols, *inherited_cols, "problem"
    )
    return non_revisits.unionByName(
        revisits.select(*metadata_cols, "original.*", error), allowMissingColumns=True
    )


def _header(name: str) -> Column:
    return F.col("headers")[name.lower()]


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its `digest`, `record_id`, and either its `payload` or the `original` that it revisits."""
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    captures = pages.select(
        "page_id",
        url.alias("url"),
        empty_if_null("html").cast("binary").alias("payload"),
    )
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    captures = captures.withColumn("digest", payload_digest("payload")).withColumn(
        "record_id", record_id
    )

    digests = materialize_as_parquet(
        captures.filter(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    canonical_page = F.min(
        F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "record_id", "url")
    )
    groups = digests.groupBy("digest").agg(
        canonical_page.alias("original"), F.count("*").alias("copies")
    )
    with_originals = salted_left_join(
        digests, groups.filter(F.col("copies") > 1).drop("copies"), "digest"
    )
    revisits = materialize_as_parquet(
        with_originals.filter(F.col("record_id") != F.col("original.record_id"))
    )
    flagged = captures.join(
        revisits.select("record_id", F.lit(True).alias("revisit")).distinct(),
        "record_id",
        "left",
    )
    return (
        flagged.filter(F.isnull("revisit"))
        .drop("revisit")
        .unionByName(revisits, allowMissingColumns=True)
    )


def _build_record(
    capture: dict, warc_date: str, chunk_bytes: int | None
) -> tuple[dict, bytes]:
    original = capture["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": capture["url"],
        "WARC-Payload-Digest": f"sha1:{capture['digest']}",
        PAGE_ID_HEADER: capture["page_id"],
    }
    if not original:
        headers["Content-Type"] = "application/http; msgtype=response"
        return headers, build_http_response(capture["payload"], chunk_bytes)
    headers["WARC-Profile"] = REVISIT_PROFILE
    headers["WARC-Refers-To"] = original["record_id"]
    headers["WARC-Refers-To-Target-URI"] = original["url"]
    return headers, b""


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which Spark's text writer restores as the line separator.

    That byte is the most significant byte of the uncompressed size. If it is nonzero, an empty gzip member, which
    always ends in zero, is appended first.
    """
    member = gzip.compress(record, compresslevel=3, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _read_file_contents(
    spark: SparkSession, input_dir: str, streamed: bool
) -> DataFrame:
    """Read each file's `content` as one row or, when streamed, as consecutive rows with the file path in `stream`.

    Gzip files are never split across partitions.
    """

    def scan(file_format: str, pattern: str, **options: str) -> DataFrame:
        return spark.read.load(
            escape_glob(input_dir),
            file_format,
            recursiveFileLookup=True,
            pathGlobFilter=pattern,
            **options,
        )

    binary_files = scan("binaryFile", "*.warc" if streamed else "*.{warc,warc.gz}")
    contents = binary_files.select(
        F.lit(None).cast("string").alias("stream"), "content"
    )
    if not streamed:
        return contents
    chunks = scan("text", "*.warc.gz", lineSep=SPLIT_DELIMITER.decode())
    return contents.union(
        chunks.select("_metadata.file_path", F.col("value").cast("binary"))
    )


def _iter_raw_records(
    batches: Iterator[pa.RecordBatch], segments: bool
) -> Iterator[Record]:
    """Yield undecoded records: only segments if `segments` is true, otherwise only unsegmented records."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["stream"].to_pylist(), batch["content"])
    )
    for stream, stream_rows in groupby(rows, itemgetter(0)):
        contents = (content.as_py() for _, content in stream_rows)
        if stream:
            records = parse_stream(
                chain(
                    [next(contents)],
                    (SPLIT_DELIMITER + content for content in contents),
                )
            )
        else:
            records = chain.from_iterable(map(parse_records, contents))
        for raw_headers, block, error in records:
            if (b"\nwarc-segment-number:" in b"\n" + raw_headers.lower()) == segments:
                yield parse_headers(raw_headers), block, error


def _decode_records(records: Iterator[Record]) -> Iterator[Record]:
    """Replace each record's block with its decoded payload."""
    for headers, block, error in records:
        yield (
            (headers, None, error)
            if error
            else (headers, *extract_record_payload(headers, block))
        )


def _to_record_batches(records: Iterator[Record]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "headers": pa.map_(pa.string(), pa.string()),
            "block": pa.binary(),
            "problem": pa.string(),
        }
    )
    rows, batch_bytes = [], 0
    for headers, block, error in records:
        rows.append((headers, block, error))
        batch_bytes += len(block or b"") + 64 * len(headers)
        if batch_bytes >= BYTES_PER_BATCH:
            yield pa.record_batch(list(zip(*rows)), schema)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin id, concatenate their blocks in order, and validate the declared total length.

    Each group holds just one record's data, because segments are deduplicated both before and after the single shuffle.
    """
    origin_id = F.coalesce(
        _header("WARC-Segment-Origin-ID"), _header("WARC-Record-ID"), F.sha1("block")
    )
    segment_number = _header("WARC-Segment-Number").try_cast("int")
    declared_length = _header("WARC-Segment-Total-Length").try_cast("long")
    # Casting between binary and string preserves the bytes, and strings can be concatenated in one step.
    block_str = F.col("block").cast("string")
    segment = F.struct(
        segment_number.alias("number"),
        declared_length.alias("total"),
        "problem",
        block_str.alias("block"),
    )
    groups = segments.groupBy(origin_id.alias("origin")).agg(
        F.sort_array(F.collect_set(segment)).alias("parts"),
        F.min(
            F.struct(segment_number, F.map_entries("headers").alias("headers"))
        ).alias("first"),
        F.greatest(F.count_if(segment_number == 1), F.lit(1)).alias("copies"),
    )

    last_segment = F.element_at("parts", -1)
    numbers = F.col("parts.number")
    actual_length = F.aggregate(
        "parts",
        F.lit(0).cast("long"),
        lambda acc, part: acc + F.octet_length(part["block"]),
    )
    error = F.coalesce(
        F.array_max("parts.problem"),
        F.when(F.array_distinct(numbers) != numbers, "conflicting_segments")
        .when(
            (numbers != F.sequence(F.lit(1), F.size(numbers)))
            | F.isnull(last_segment["total"]),
            "missing_segment",
        )
        .when(actual_length != last_segment["total"], "length_mismatch"),
    )
    reassembled = groups.select(
        F.map_from_entries("first.headers").alias("headers"),
        F.array_join("parts.block", "").cast("binary").alias("block"),
        error.alias("problem"),
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
    )
    return reassembled.drop("copy")
