"""Tests for converting handcrafted ARC files to WARC and reading them back. Captures and corruption are synthetic."""

import base64
import gzip
import hashlib
import uuid
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from itemflow.llm.archives import (
    REVISIT_PROFILE,
    UNKNOWN_DATE,
    convert_archives,
    list_archives,
    read_warc,
)

HTTP_OK_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that looks like a record terminator followed by another record's header.
DECOY = b"\xff\x00\n\nhttp://decoy.example/ 10.0.0.9 20010101000000 text/html 3\nabc\r\n\r\n"


def make_arc_record(header: str, block: bytes) -> bytes:
    return f"{header} {len(block)}\n".encode() + block + b"\n"


def make_arc_file_header(version: int) -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return make_arc_record(
        f"filedesc://old.arc 0 19960923142103 text/plain{v2_fields}",
        f"{version} 0 Test\nURL ...\n".encode(),
    )


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


VERSION_1 = [
    make_arc_file_header(1),
    make_arc_record(
        "http://a.example/my page 10.0.0.1 19961104142103 text/html; charset=x",
        HTTP_OK_HEADER + DECOY,
    ),
    make_arc_record(
        "dns:a.example 10.0.0.2 199611041421 text/dns", b"a.example. A 10.0.0.1"
    ),
    b"noise that is no header\n",
    make_arc_record(
        "http://a.example/empty 10.0.0.1 19961399000000 no-type", HTTP_OK_HEADER
    ),
    make_arc_record(
        "http://a.example/large 10.0.0.1 19961104142104 text/html",
        HTTP_OK_HEADER + b"x" * 3_000_000,
    ),
    make_arc_record(
        "http://a.example/cut 10.0.0.1 19961104142105 text/html",
        HTTP_OK_HEADER + DECOY + b"lost",
    )[:-5],
]
VERSION_2 = [
    make_arc_file_header(2),
    make_arc_record(
        "http://b.example/ 10.0.0.3 20000101000000 text/html 301 f00d http://c.example/ 99 old.arc",
        HTTP_OK_HEADER + DECOY,
    ),
    make_arc_record(
        "http://b.example/empty 10.0.0.3 20000101000001 text/html 200 - - 300 old.arc",
        HTTP_OK_HEADER,
    ),
]


@pytest.fixture(scope="module")
def arc_folder(tmp_path_factory) -> str:
    arc_dir = tmp_path_factory.mktemp("crawl") / "old files+1"
    (arc_dir / "deeper").mkdir(parents=True)
    (arc_dir / "old.arc").write_bytes(b"".join(VERSION_1))
    (arc_dir / "deeper" / "old.arc.gz").write_bytes(
        b"".join(map(gzip.compress, VERSION_2))
    )
    (arc_dir / "blank.arc").write_bytes(b"\n")
    return str(arc_dir)


@pytest.fixture(scope="module")
def warc_files(spark, arc_folder, tmp_path_factory):
    files_df = list_archives(spark, arc_folder).withColumn("position", lit("extra"))
    edge_case_df = files_df.union(files_df).union(spark.sql("SELECT NULL, NULL"))
    return convert_archives(edge_case_df, str(tmp_path_factory.mktemp("warc")))


@pytest.fixture(scope="module")
def records(warc_files) -> dict:
    rows = read_warc(warc_files).collect()
    assert len(rows) == len(VERSION_1) + len(VERSION_2) and all(
        row.is_intact for row in rows
    )
    return {
        row.fields.get("warc-target-uri", row.fields["warc-type"]): row for row in rows
    }


def test_response_preserves_payload_and_maps_headers(records, arc_folder):
    response = records["http://a.example/my%20page"]
    source_uri = (
        f"file:{arc_folder}/old.arc#{b''.join(VERSION_1).index(HTTP_OK_HEADER)}"
    )
    assert (response.http_headers, response.payload) == (HTTP_OK_HEADER, DECOY)
    assert response.fields == {
        "warc-type": "response",
        "warc-record-id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, source_uri).urn}>",
        "warc-date": "1996-11-04T14:21:03Z",
        "warc-target-uri": "http://a.example/my%20page",
        "warc-ip-address": "10.0.0.1",
        "warc-block-digest": digest(HTTP_OK_HEADER + DECOY),
        "warc-payload-digest": digest(DECOY),
        "content-type": "application/http; msgtype=response",
        "content-length": str(len(HTTP_OK_HEADER + DECOY)),
    }
    assert len(records["http://a.example/large"].payload) == 3_000_000


def test_duplicate_payload_across_files_becomes_revisit_record(records):
    original_fields = records["http://a.example/my%20page"].fields
    revisit = records["http://b.example/"]
    assert (revisit.fields["warc-type"], revisit.fields["warc-profile"]) == (
        "revisit",
        REVISIT_PROFILE,
    )
    assert (revisit.http_headers, revisit.payload) == (HTTP_OK_HEADER, b"")
    assert revisit.fields["warc-refers-to"] == original_fields["warc-record-id"]
    assert revisit.fields["warc-refers-to-date"] == original_fields["warc-date"]
    assert revisit.fields["warc-payload-digest"] == digest(DECOY)
    assert (revisit.fields["arc-checksum"], revisit.fields["arc-location"]) == (
        "f00d",
        "http://c.example/",
    )
    assert records["http://b.example/empty"].fields["warc-type"] == "revisit"


def test_non_http_and_corrupt_records_convert_without_data_loss(records):
    dns_fields = records["dns:a.example"].fields
    partial = records["http://a.example/cut"]
    assert [dns_fields[name] for name in ("warc-type", "warc-date")] == [
        "resource",
        "1996-11-04T14:21:00Z",
    ]
    assert records["metadata"].payload.strip() == b"noise that is no header"
    assert records["http://a.example/empty"].fields["warc-date"] == UNKNOWN_DATE
    assert (
        partial.fields["warc-type"],
        partial.fields["warc-truncated"],
        partial.payload,
    ) == ("response", "unspecified", DECOY)


def test_each_record_is_a_separate_gzip_member(warc_files):
    for file_uri, _, record_count in warc_files.collect():
        data, members = Path(file_uri.removeprefix("file:")).read_bytes(), []
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(data))
            data = decompressor.unused_data
        assert len(members) == record_count
        assert all(
            member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
            for member in members
        )


@pytest.mark.parametrize(
    ("least", "revisits"), [(None, []), (1, ["http://a.example/my%20page"])]
)
def test_deduplication_respects_min_size_and_precedence(
    spark, arc_folder, tmp_path, least, revisits
):
    latest_first = -col("fields")["date"].cast("long")
    rows = read_warc(
        convert_archives(
            list_archives(spark, arc_folder), str(tmp_path), least, latest_first
        )
    ).collect()
    assert [
        row.fields["warc-target-uri"]
        for row in rows
        if row.fields["warc-type"] == "revisit"
    ] == revisits


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        read_warc(
            convert_archives(spark.createDataFrame([], "file string"), str(tmp_path))
        ).collect()
        == []
    )
