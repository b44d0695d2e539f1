"""Convert legacy ARC web archives (versions 1 and 2) to WARC 1.1, deduplicating payloads.

The first pass indexes the ARC records. Spark uses the index to build the WARC headers and find duplicate payloads
across all files. The second pass streams each ARC file into its WARC file, so payloads are never shuffled.
"""

import gzip
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    overlay,
    regexp_replace,
    replace,
    rpad,
    sha1,
    struct,
    substring,
    translate,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemflow.llm.archive_records import (
    iter_arc_records,
    extract_http_headers,
    open_archive,
    read_bytes,
    sha1_base32,
    iter_warc_records,
)
from itemflow.llm.task_files import new_file, require_empty_folder
from itemflow.llm.tasks import map_batches
from itemflow.operators.skew import task_count, with_group_totals
from itemflow.sources.scratch import checkpoint

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_GZIP_LEVEL = 4
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024
_ARC_INDEX_SCHEMA = """
    file string, position long, length long, fields map<string, string>,
    http_headers binary, block_digest string, headers_digest string, payload_digest string"""
_WARC_RECORD_SCHEMA = "file string, fields map<string, string>, http_headers binary, payload binary, is_intact boolean"


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the files under ``path``, returning their paths in a ``file`` column."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(url_decode(replace("path", lit("+"), lit("%2B"))).alias("file"))


def convert_archives(
    files: DataFrame,
    path: str,
    min_revisit_bytes: int | None = 0,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert each ARC ``file`` to a WARC file with per-record gzip compression, writing to a new folder.

    Returns each WARC ``file`` with its ``source`` and number of ``records``. See ``with_warc_metadata`` for
    ``min_revisit_bytes`` and ``precedence``. Null paths, duplicate paths and extra columns are ignored. A file with
    no records produces no output, and a corrupt gzip stream fails the job.
    """
    folder = require_empty_folder(files.sparkSession, path)
    records = with_warc_metadata(
        checkpoint(build_arc_index(files)), min_revisit_bytes, precedence
    )
    copy_plan = records.select(
        "file", "position", "length", _warc_header().alias("header")
    )
    sorted_plan = copy_plan.repartition(
        task_count(copy_plan), "file"
    ).sortWithinPartitions("file", "position")
    return checkpoint(
        map_batches(
            sorted_plan,
            partial(_write_warc_files, folder.uri),
            "file string, source string, records long",
        )
    )


def build_arc_index(files: DataFrame) -> DataFrame:
    """Return one row per ARC record with its block location, header ``fields``, HTTP headers and SHA-1 digests."""
    return _scan_archives(files, _iter_arc_index_rows, _ARC_INDEX_SCHEMA)


def with_warc_metadata(
    arc_index: DataFrame,
    min_revisit_bytes: int | None = 0,
    precedence: Column | None = None,
) -> DataFrame:
    """Add ``record_id``, ``date``, ``uri``, ``record_type`` and, for a revisit, the ``original`` it refers to.

    The ID is a UUIDv5 of the record's file and offset. File descriptions map to ``warcinfo``, HTTP responses to
    ``response``, other captures to ``resource`` and unparsed bytes to ``metadata``. Invalid dates fall back to
    ``UNKNOWN_DATE``.

    Non-truncated responses with payloads of at least ``min_revisit_bytes`` are deduplicated by payload digest; pass
    None to disable this. The original is the record with the lowest ``precedence`` (an expression over the index),
    with ties broken by date, file and offset. Duplicates become ``revisit`` records that keep only their HTTP headers.
    """
    arc_fields = col("fields")
    date_digits = rpad(arc_fields["date"], 14, "0")
    timestamp = regexp_replace(
        date_digits, r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    records = arc_index.withColumns(
        {
            "record_id": _uuid5(concat_ws("#", "file", "position")),
            "date": when(
                timestamp.try_cast("timestamp_ntz").isNull(), UNKNOWN_DATE
            ).otherwise(concat(timestamp, lit("Z"))),
            "uri": replace(arc_fields["url"], lit(" "), lit("%20")),
            "is_truncated": col("length") < arc_fields["length"].cast("long"),
            "record_type": when(arc_fields.isNull(), "metadata")
            .when(arc_fields["url"].startswith("filedesc:"), "warcinfo")
            .when(length("http_headers") > 0, "response")
            .otherwise("resource"),
        }
    )
    meets_min_size = col("length") - length("http_headers") >= lit(min_revisit_bytes)
    can_dedup = (
        (col("record_type") == "response") & ~col("is_truncated") & meets_min_size
    )
    keyed = records.withColumn(
        "content", when(can_dedup, col("payload_digest")).otherwise(col("record_id"))
    )
    precedence_col = (lit(0) if precedence is None else precedence).alias("precedence")
    sort_key = struct(precedence_col, "date", "file", "position", "record_id", "uri")
    is_revisit = col("original.record_id") != col("record_id")

    def override_if_revisit(name: str, value: Column) -> Column:
        return when(is_revisit, value).otherwise(col(name))

    return (
        with_group_totals(keyed, ["content"], "record_id", original=(F.min, sort_key))
        .drop("content")
        .withColumns(
            {
                "record_type": override_if_revisit("record_type", lit("revisit")),
                "length": override_if_revisit("length", length("http_headers")),
                "block_digest": override_if_revisit(
                    "block_digest", col("headers_digest")
                ),
                "original": when(
                    is_revisit,
                    struct("original.record_id", "original.uri", "original.date"),
                ),
            }
        )
    )


def read_warc(files: DataFrame) -> DataFrame:
    """Read each WARC ``file`` into one row per record, with header ``fields``, ``http_headers`` and ``payload``.

    Field names are lowercased. ``is_intact`` is true if the data matches the record's declared length and SHA-1
    digests.
    """
    return _scan_archives(files, _iter_warc_rows, _WARC_RECORD_SCHEMA)


def _uuid5(name: Column) -> Column:
    digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_pattern = "(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return regexp_replace(
        overlay(digest, variant, 17), uuid_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _warc_header() -> Column:
    """Build the WARC header from the ``with_warc_metadata`` columns, omitting null fields."""
    arc_fields = col("fields")
    record_type = col("record_type")
    is_http = record_type.isin("response", "revisit")
    is_capture = ~record_type.isin("warcinfo", "metadata")
    mime_type = when(
        arc_fields["content_type"].contains("/"), arc_fields["content_type"]
    ).otherwise("application/octet-stream")
    warc_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": when(is_capture, col("uri")),
        "WARC-IP-Address": when(
            is_capture & ~arc_fields["ip"].isin("-", "0", "0.0.0.0"), arc_fields["ip"]
        ),
        "WARC-Profile": when(record_type == "revisit", REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": col("original.date"),
        "WARC-Truncated": when(col("is_truncated"), "unspecified"),
        "WARC-Block-Digest": concat(lit("sha1:"), "block_digest"),
        "WARC-Payload-Digest": when(is_capture, concat(lit("sha1:"), "payload_digest")),
        "ARC-Checksum": nullif(arc_fields["checksum"], lit("-")),
        "ARC-Location": nullif(arc_fields["location"], lit("-")),
        "Content-Type": when(is_http, "application/http; msgtype=response").otherwise(
            mime_type
        ),
        "Content-Length": col("length").cast("string"),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in warc_fields.items())
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n")).cast("binary")


def _scan_archives(
    files: DataFrame, read_rows: Callable[[str], Iterator[dict]], schema: str
) -> DataFrame:
    """Distribute the files across tasks and read their rows into size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(
            read_rows(file) for batch in batches for file in batch["file"].to_pylist()
        ):
            rows.append(row)
            buffered_bytes += (
                _ROW_BYTES + len(row["http_headers"]) + len(row.get("payload", b""))
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(
        files.select("file").dropna().distinct().repartition(task_count(files)),
        read_partition,
        schema,
    )


def _iter_arc_index_rows(file: str) -> Iterator[dict]:
    with open_archive(file) as stream:
        for position, fields, block in iter_arc_records(stream):
            http_headers = extract_http_headers(block)
            yield {
                "file": file,
                "position": position,
                "length": len(block),
                "fields": fields,
                "http_headers": http_headers,
                "block_digest": sha1_base32(block),
                "headers_digest": sha1_base32(http_headers),
                "payload_digest": sha1_base32(block[len(http_headers) :]),
            }


def _iter_warc_rows(file: str) -> Iterator[dict]:
    with open_archive(file) as stream:
        for fields, block in iter_warc_records(stream):
            is_http = fields.get("content-type", "").startswith("application/http")
            http_headers = extract_http_headers(block) if is_http else b""
            payload = block[len(http_headers) :]
            digest_checks = [(fields.get("warc-block-digest", ""), block)]
            if fields.get("warc-type") != "revisit":
                digest_checks.append((fields.get("warc-payload-digest", ""), payload))
            digests_match = all(
                digest == f"sha1:{sha1_base32(data)}"
                for digest, data in digest_checks
                if digest.startswith("sha1:")
            )
            yield {
                "file": file,
                "fields": fields,
                "http_headers": http_headers,
                "payload": payload,
                "is_intact": digests_match
                and len(block) == int(fields["content-length"]),
            }


def _write_warc_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one WARC file per source file. Names and contents are deterministic, so task retries are idempotent."""
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for source, records in groupby(rows, itemgetter("file")):
        stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
        target = f"{folder}/{stem}-{sha1_base32(source.encode())[:16]}.warc.gz"
        record_count = 0
        with open_archive(source) as stream, new_file(target) as file:
            for record in records:
                stream.seek(record["position"])
                content = (
                    record["header"]
                    + read_bytes(stream, record["length"])
                    + b"\r\n\r\n"
                )
                file.write(gzip.compress(content, _GZIP_LEVEL, mtime=0))
                record_count += 1
        yield pa.record_batch(
            {"file": [target], "source": [source], "records": [record_count]}
        )
