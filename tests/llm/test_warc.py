"""Tests for WARC I/O and derivative records. All captures, including corrupt ones, are synthetic."""

import gzip
import json
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from earlytally.llm.warc_derivatives import convert_archive, derive_records, digest
from earlytally.llm.warc_files import (
    fields_to_dict,
    parse_fields,
    read_warc,
    write_warc,
)
from earlytally.llm.web_pages import parse_html
from tests.llm.rows import with_clashing_columns

PAGE = b"<title>T &amp; t</title><script>'</p>'</script><p>One\n <b>tw</b>o<a href='/x?a>b'>!</a>"


def make_response_record(
    record_id: int, payload: bytes, http_head: str = "200 OK", stated: str | None = None
) -> tuple:
    block = f"HTTP/1.1 {http_head}\r\n\r\n".encode() + payload
    header_lines = [
        "WARC/1.0",
        "WARC-Type: response",
        f"WARC-Record-ID: <urn:test:{record_id}>",
        "WARC-Date: 2026-01-02T03:04:05Z",
        f"WARC-Target-URI: http://example.com/{record_id}",
        f"WARC-Payload-Digest: {stated or digest(payload)}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(header_lines), block


def serialized(record: tuple) -> bytes:
    return record[0].encode() + b"\r\n\r\n" + record[1] + b"\r\n\r\n"


def records(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "header string, block binary")
    )


def count_records(df) -> Counter:
    return Counter((row.header, row.block) for row in df.collect())


def test_parse_html_extracts_text_title_and_links():
    assert parse_html(PAGE.decode()) == ("One two!", "T & t", ("/x?a>b",))
    assert (
        parse_html("a<br>b<!-- <p> --> 1 < 2<td>c</td><P>&lt;d&gt;<i").text
        == "a\nb 1 < 2 c\n<d>"
    )


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<script>", '<a b="', "<title></title "]
)
def test_parses_unclosed_markup_in_linear_time(piece):
    assert parse_html("seen" + piece * 200_000).text == "seen"


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_write_read_round_trip(spark, tmp_path, compression):
    nested_record = serialized(make_response_record(0, b"inner"))
    rows = [
        make_response_record(1, bytes(range(256)) * 20_000),
        make_response_record(2, nested_record),
        make_response_record(3, b""),
    ] * 2
    write_warc(
        records(spark, rows + [(None, None)]), str(tmp_path / "out"), compression
    )
    actual_rows = read_warc(spark, str(tmp_path / "out")).collect()
    assert sorted((row.header, bytes(row.block)) for row in actual_rows) == sorted(rows)


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    first_record, second_record = (
        serialized(make_response_record(record_id, PAGE)) for record_id in (1, 2)
    )
    (tmp_path / "a.warc").write_bytes(
        first_record + b"junk\nmore junk\n" + second_record[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(first_record) + gzip.compress(second_record)[:30]
    )
    records_df = read_warc(spark, str(tmp_path))
    assert records_df.filter("header IS NULL").count() == 2
    metadata_df = derive_records(records_df).filter("record_type = 'metadata'")
    assert sorted(row.source_intact for row in metadata_df.collect()) == [
        False,
        True,
        True,
    ]


def test_reading_resumes_after_corrupt_gzip_member(spark, tmp_path):
    rows = [make_response_record(record_id, PAGE) for record_id in (1, 2, 3)]
    first_member, second_member, third_member = (
        gzip.compress(serialized(row)) for row in rows
    )
    (tmp_path / "a.warc.gz").write_bytes(
        first_member + second_member[:-8] + bytes(8) + third_member
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    assert count_records(read_warc(spark, str(tmp_path))) == Counter(
        [rows[0], (None, None), rows[2]]
    )


COMPRESSION_LAYOUTS = {
    "plain": b"".join,
    "by record": lambda parts: b"".join(gzip.compress(part, 0) for part in parts),
    "as a whole": lambda parts: gzip.compress(b"".join(parts), 0),
}


@pytest.mark.parametrize("packing", COMPRESSION_LAYOUTS)
def test_splits_large_file_without_parsing_nested_archives(spark, tmp_path, packing):
    rng = random.Random(0)
    nested_records = [
        serialized(make_response_record(0, rng.randbytes(200))) for _ in range(40)
    ]
    payloads = [rng.randbytes(rng.randrange(1500)) for _ in range(60)]
    payloads[10], payloads[40] = (
        COMPRESSION_LAYOUTS[layout](nested_records) for layout in ("plain", "by record")
    )
    rows = [
        make_response_record(record_id, payload)
        for record_id, payload in enumerate(payloads, start=1)
    ]
    parts = [serialized(row) for row in rows]
    (tmp_path / "100% large").write_bytes(
        COMPRESSION_LAYOUTS[packing]([*parts[:25], b"junk\n", *parts[25:]])
    )
    (tmp_path / "small").write_bytes(parts[0])

    records_df = read_warc(spark, str(tmp_path), split_bytes=7000)
    assert count_records(records_df) == Counter([*rows, rows[0], (None, None)])
    if packing != "as a whole":
        partition_counts_df = records_df.groupBy(spark_partition_id()).count()
        assert partition_counts_df.agg(F.max("count")).first()[0] < len(rows) / 3


def test_each_written_record_starts_new_gzip_member(spark, tmp_path):
    rows = [
        make_response_record(1, PAGE),
        make_response_record(2, bytes(2**24 + 5)),
        make_response_record(3, b""),
    ]
    write_warc(records(spark, rows).coalesce(1), str(tmp_path / "out"))
    (warc_path,) = (tmp_path / "out").glob("*.warc.gz")
    assert gzip.decompress(warc_path.read_bytes()) == b"".join(map(serialized, rows))
    assert zlib.decompressobj(31).decompress(warc_path.read_bytes()) == serialized(
        rows[0]
    )
    assert count_records(read_warc(spark, str(warc_path), split_bytes=5000)) == Counter(
        rows
    )


def test_derivatives_are_linked_and_preserve_source_fields(spark, tmp_path):
    http_head = "200 OK\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n  c"
    source = make_response_record(7, PAGE, http_head)
    (tmp_path / "in.warc.gz").write_bytes(gzip.compress(serialized(source)))
    convert_archive(spark, str(tmp_path / "in.warc.gz"), str(tmp_path / "out"))
    (metadata,), (conversion,) = (
        read_warc(spark, f"{tmp_path}/out/{record_type}").collect()
        for record_type in ("metadata", "conversion")
    )
    assert conversion.block == b"One two!"
    content = json.loads(metadata.block)
    assert content["warc_fields"] == [list(field) for field in parse_fields(source[0])]
    assert content["http_fields"] == [["Set-Cookie", "a"], ["Set-Cookie", "b c"]]
    assert (content["title"], content["links"], content["intact"]) == (
        "T & t",
        ["/x?a>b"],
        True,
    )
    for record, concurrent_record in ((metadata, conversion), (conversion, metadata)):
        fields = fields_to_dict(parse_fields(record.header))
        assert fields["warc-refers-to"] == "<urn:test:7>"
        assert fields["warc-target-uri"] == "http://example.com/7"
        assert fields["warc-date"] == "2026-01-02T03:04:05Z"
        assert fields["warc-refers-to-payload-digest"] == digest(PAGE)
        assert fields["warc-refers-to-block-digest"] == digest(source[1])
        assert fields["warc-block-digest"] == digest(record.block)
        assert (
            fields["warc-concurrent-to"]
            == fields_to_dict(parse_fields(concurrent_record.header))["warc-record-id"]
        )


def test_derive_records_handles_edge_case_responses(spark):
    compressed = gzip.compress(b"<p>packed")
    chunked = b"3\r\n%b\r\n%x;x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    rows = [
        make_response_record(
            1, chunked, "200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip"
        ),
        make_response_record(
            2, b"<b> caf\xe9", "200 OK\r\nContent-Type: text/plain; charset=latin-1"
        ),
        make_response_record(
            3, b"<meta charset=nonsense>caf\xc3\xa9 \xff", stated="sha1:WRONG"
        ),
        make_response_record(4, b""),
        make_response_record(5, b"\x89PNG", "200 OK\r\nContent-Type: image/png"),
        make_response_record(6, b"gone", "404 Not Found"),
        make_response_record(7, b"\xff\xff", "200 OK\r\nContent-Encoding: gzip"),
        (make_response_record(8, b"")[0], None),
        ("WARC/1.0\r\nWARC-Type: request", b"GET /"),
        (None, b"x"),
    ]
    derived_df = derive_records(records(spark, rows * 2))
    assert derived_df.count() == 2 * derived_df.distinct().count()
    rows_by_key = {
        (r.record_type, int(r.refers_to[10:-1])): r for r in derived_df.collect()
    }
    text_by_id = {
        n: row.block.decode()
        for (record_type, n), row in rows_by_key.items()
        if record_type == "conversion"
    }
    assert text_by_id == {1: "packed", 2: "<b> café", 3: "café �", 4: ""}
    assert [n for n in range(1, 9) if not rows_by_key["metadata", n].source_intact] == [
        3,
        8,
    ]
    assert [
        n
        for n in range(1, 9)
        if json.loads(rows_by_key["metadata", n].block)["problem"]
    ] == [7, 8]
    assert rows_by_key["conversion", 3].source_payload_digest == "sha1:WRONG"
    assert derive_records(records(spark, [])).count() == 0
