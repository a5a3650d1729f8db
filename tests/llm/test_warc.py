"""The pages and corrupt archives in these tests are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest

from patronage.llm.warc import read_warc, resolve_revisits, write_warc
from patronage.llm.warc_format import (
    format_record,
    extract_http_payload,
    build_http_response,
    parse_headers,
    parse_records,
    segment_record,
)
from tests.comparing import assert_same_rows, physical_plan
from tests.llm.texts import EDGE_CASE_ROWS

PAGE_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
PAYLOAD = random.Random(0).randbytes(1500)


def make_segmented_records(
    page_id, message=build_http_response(PAYLOAD, 70), **extra_headers
):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{page_id}>",
        "Page-ID": page_id,
    }
    return list(
        segment_record(
            {**headers, "Content-Type": "application/http", **extra_headers},
            message,
            128,
        )
    )


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            CHUNKED_RESPONSE_HEADERS
            + b"3;name=value\r\na\r\n\r\nA \r\n0\r\n\r\n56789\r\n0\r\nTrailer: x\r\n\r\n",
            b"a\r\n0\r\n\r\n56789",
        ),
        (CHUNKED_RESPONSE_HEADERS + b"0\r\n\r\n", b""),
        (
            b"HTTP/1.0 200 OK\n\n3\r\nTransfer-Encoding: chunked\r\n",
            b"3\r\nTransfer-Encoding: chunked\r\n",
        ),
        (CHUNKED_RESPONSE_HEADERS + b"3\r\nabc\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"2\r\nabc\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"f" * 40 + b"\r\nabc", None),
        (b"HTTP/1.1 200 OK", None),
    ],
)
def test_chunked_framing(message, payload):
    assert extract_http_payload(message) == payload


@pytest.mark.parametrize("streamed", [False, True])
def test_segmented_pages_round_trip_across_multiple_files(
    spark, tmp_path, cluttered, streamed
):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n"
    pages = [(page_id, None, html) for page_id, html in EDGE_CASE_ROWS]
    pages += [
        (1, "http://example.org/é", warc_like_html),
        (2, "a\r\nPage-ID: 3", "é" * 4000),
        *[(4, "", "twice" * 900)] * 2,
    ]
    write_warc(
        cluttered(PAGE_SCHEMA, *pages),
        f"{tmp_path}/a [1]",
        segment_bytes=1001,
        chunk_bytes=77,
        file_bytes=20_000,
    )

    records_df = read_warc(spark, f"{tmp_path}/a [1]", streamed=streamed)
    actual_df = resolve_revisits(records_df).select(
        "page_id", "url", "payload", "problem"
    )
    expected = [
        (id_, url and url.replace("\r\n", "%0D%0A"), (html or "").encode(), None)
        for id_, url, html in pages
    ]
    assert_same_rows(actual_df, expected)
    assert len(list(tmp_path.glob("*/*.warc.gz"))) > 15


def test_duplicate_payloads_become_revisits_of_lowest_id_unless_below_min_size(
    spark, tmp_path, frame
):
    pages = [
        (3, "c", "large"),
        (1, "a", "large"),
        (None, "b", "large"),
        (4, "d", "tiny"),
        (5, "e", "tiny"),
    ]
    write_warc(
        frame(PAGE_SCHEMA, *pages),
        f"{tmp_path}/out",
        min_revisit_bytes=5,
        chunk_bytes=None,
    )
    actual_df = resolve_revisits(read_warc(spark, f"{tmp_path}/out")).select(
        "url", "record_type", "refers_to"
    )
    assert_same_rows(
        actual_df,
        [
            *((url, "response", None) for url in "ade"),
            *((url, "revisit", 1) for url in "bc"),
        ],
    )


def test_each_record_is_a_separate_gzip_member(tmp_path, frame):
    write_warc(
        frame(PAGE_SCHEMA, (1, "a", "x" * 100)), f"{tmp_path}/out", segment_bytes=150
    )
    content = b"".join(path.read_bytes() for path in tmp_path.glob("out/*.warc.gz"))
    decompressor = zlib.decompressobj(31)
    ((first_raw_headers, first_block, _),) = parse_records(
        decompressor.decompress(content)
    )
    ((last_raw_headers, last_block, _),) = parse_records(
        gzip.decompress(decompressor.unused_data)
    )
    first_headers = parse_headers(first_raw_headers)
    last_headers = parse_headers(last_raw_headers)
    assert (
        first_headers["warc-payload-digest"]
        == "sha1:" + base64.b32encode(hashlib.sha1(b"x" * 100).digest()).decode()
    )
    assert (last_headers["warc-type"], last_headers["warc-segment-origin-id"]) == (
        "continuation",
        first_headers["warc-record-id"],
    )
    assert int(last_headers["warc-segment-total-length"]) == len(
        first_block + last_block
    )


@pytest.mark.parametrize("streamed", [False, True])
def test_segments_are_ordered_by_number_and_verified(spark, tmp_path, streamed):
    bad_length_segment = make_segmented_records(
        5, build_http_response(PAYLOAD, 70)[:-1]
    )[-1].replace(b"Total-Length: 1", b"Total-Length: 9")
    records = [
        *make_segmented_records(1),
        *make_segmented_records(1)[3:6],
        *make_segmented_records(2)[:4] + make_segmented_records(2)[5:],
        *make_segmented_records(3)[:-1],
        *make_segmented_records(4)[1:],
        *make_segmented_records(5)[:-1] + [bad_length_segment],
        *make_segmented_records(6)
        + make_segmented_records(6, build_http_response(PAYLOAD[::-1], 70))[2:3],
        *make_segmented_records(7, CHUNKED_RESPONSE_HEADERS + b"zz\r\n" + PAYLOAD),
        *make_segmented_records(8, **{"WARC-Payload-Digest": "sha1:" + "A" * 32}),
        format_record(
            {"WARC-Type": "revisit", "Page-ID": 9, "WARC-Refers-To": "<urn:test:2>"},
            b"",
        ),
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "plain.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    problems = {
        2: "missing_segment",
        3: "missing_segment",
        None: "missing_segment",
        5: "length_mismatch",
    }
    problems |= {
        6: "conflicting_segments",
        7: "bad_framing",
        8: "digest_mismatch",
        9: "missing_response",
    }
    assert_same_rows(
        resolve_revisits(read_warc(spark, str(tmp_path), streamed=streamed)).select(
            "page_id", "payload", "problem"
        ),
        [
            (1, PAYLOAD, None),
            *((page_id, None, problem) for page_id, problem in problems.items()),
        ],
    )


def test_deduplicates_continuation_segments_in_one_shuffle(spark, tmp_path):
    first_segment, *continuations = make_segmented_records(1)
    other_segments = [
        segment
        for page_id in range(2, 200)
        for segment in make_segmented_records(page_id)
    ]
    for index in range(3):
        (tmp_path / f"{index}.warc").write_bytes(
            b"".join(
                [first_segment, *continuations, *other_segments[index::3]]
                + continuations
            )
        )
    records_df = read_warc(spark, str(tmp_path)).select("page_id", "payload", "problem")
    assert physical_plan(records_df).count(") Exchange") == 1
    assert_same_rows(
        records_df, [(page_id, PAYLOAD, None) for page_id in (1, 1, *range(1, 200))]
    )


def test_corrupt_files_report_errors_and_return_readable_records(spark, tmp_path):
    def make_record(page_id):
        return format_record(
            {"WARC-Type": "resource", "Page-ID": page_id, "Folded": "a\r\n b"}, PAYLOAD
        )

    (tmp_path / "a.warc").write_bytes(
        b"junk\nmore junk\n"
        + make_record(1)
        + b"WARC/1.1\r\n\r\nbody\r\n"
        + make_record(2)[:-50]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(make_record(3)) + gzip.compress(make_record(4))[:-500]
    )
    records_df = read_warc(spark, str(tmp_path))
    expected = [
        (1, None),
        (3, None),
        (2, "truncated"),
        (4, "truncated"),
        *[(None, "malformed")] * 2,
    ]
    assert_same_rows(records_df.select("page_id", "problem"), expected)
    assert_same_rows(
        records_df.filter("problem IS NULL").select("headers.folded", "payload"),
        [("a b", PAYLOAD)] * 2,
    )


def test_streamed_read_raises_on_truncated_gzip(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"".join(make_segmented_records(1)))[:-500]
    )
    with pytest.raises(Exception, match="cut.warc.gz"):
        read_warc(spark, str(tmp_path), streamed=True).count()


def test_empty_input(spark, tmp_path, frame):
    write_warc(frame(PAGE_SCHEMA), f"{tmp_path}/out")
    assert resolve_revisits(read_warc(spark, f"{tmp_path}/out")).isEmpty()
