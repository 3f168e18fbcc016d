"""Convert legacy ARC web archives to WARC, deduplicating payloads.

ARC records have only a header line and a length. WARC requires an identifier, a timestamp,
a type and digests, so those are synthesised. The files are read twice: first to compute the
digests that identify revisit records, then to write the output. Each task holds one file in
memory at a time, conventionally about 100 MB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm.kernels.records import (
    arc_records,
    gzip_member,
    to_record_batches,
    warc_records,
)
from shelfrank.operators.joins import join_skewed
from shelfrank.sources import folders
from shelfrank.workspace import materialize

_BLOCK_SCHEMA = "http_head binary, payload_bytes long, head_digest string, payload_digest string, block_digest string"
_ARC_SCHEMA = "version int, url string, ip string, captured string, content_type string, problem string"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_KEY = ["file", "offset"]
_PAYLOAD_KEY = ["payload_digest", "payload_bytes"]


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the ARC files under ``path`` into one row per record: file, offset, header fields, digests and ``problem``.

    ``problem`` is ``truncated`` if the file ends mid-record, ``header`` for a byte range without a
    parseable header line and ``compression`` for the remainder of a corrupt gzip file. Rows of the
    last two kinds carry no other data except their file and offset.
    """
    return _read_archives(spark, path, arc_records, _ARC_SCHEMA, payloads)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the WARC files under ``path`` into one row per record: file, offset, ``headers`` and content digests."""
    return _read_archives(
        spark, path, warc_records, "headers map<string, string>", payloads
    )


def convert_arc(
    spark: SparkSession,
    arc_path: str,
    warc_dir: str,
    min_revisit_bytes: int = 0,
    order: Column | str = "date",
) -> DataFrame:
    """Convert the ARC files under ``arc_path`` to WARC files in a new directory, and return an index of their records.

    A version block becomes ``warcinfo``, an HTTP exchange ``response`` and anything else ``resource``.
    Complete responses with payloads of at least ``min_revisit_bytes`` are deduplicated: the first by ``order``
    keeps its payload, and each duplicate becomes a ``revisit`` of it. ``order`` may use the columns of
    ``read_arc`` and ``date``; nulls sort first, and ties go to the earlier file and offset. Empty payloads
    get no special handling, invalid dates default to the Unix epoch, and unreadable records are listed
    with their ``problem`` and a null type. An input without records produces an empty output directory.
    """
    folders.require_absent(spark, warc_dir)
    index = _with_warc_metadata(read_arc(spark, arc_path, payloads=False)).withColumn(
        "order", F.coalesce(order)
    )
    index = materialize(
        index.select(
            *_RECORD_KEY,
            *_PAYLOAD_KEY,
            "order",
            "record_id",
            "record_type",
            "url",
            "date",
            "problem",
        )
    )

    is_complete_response = (F.col("record_type") == "response") & F.col(
        "problem"
    ).isNull()
    responses = index.where(
        is_complete_response & (F.col("payload_bytes") >= min_revisit_bytes)
    )
    first_record = F.min(
        F.struct("order", *_RECORD_KEY, "record_id", "url", "date")
    ).alias("original")
    originals = (
        responses.groupBy(_PAYLOAD_KEY)
        .agg(first_record, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = join_skewed(responses, originals, _PAYLOAD_KEY).where(
        F.col("record_id") != F.col("original.record_id")
    )
    duplicates = materialize(
        duplicates.select(
            "record_id",
            F.col("original").dropFields("order", *_RECORD_KEY).alias("original"),
        )
    )

    def mark_revisits(records: DataFrame) -> DataFrame:
        record_type = F.when(F.col("original").isNotNull(), "revisit").otherwise(
            F.col("record_type")
        )
        return records.join(duplicates, "record_id", "left").withColumn(
            "record_type", record_type
        )

    readable_records = _with_warc_metadata(read_arc(spark, arc_path)).where(
        F.col("record_type").isNotNull()
    )
    write_records(
        mark_revisits(readable_records).select(
            _serialize_warc_record().alias("record")
        ),
        warc_dir,
        ".warc.gz",
    )
    refers_to = F.col("original.record_id").alias("refers_to")
    return mark_revisits(index).select(
        *_RECORD_KEY,
        "record_id",
        "record_type",
        "url",
        *_PAYLOAD_KEY,
        refers_to,
        "problem",
    )


def write_records(records: DataFrame, output_dir: str, suffix: str) -> None:
    """Write each binary ``record`` as a gzip member, with one file per partition in a new directory.

    Uses Spark's text writer, so each file is committed once and in full even if tasks fail. The writer
    passes bytes through unchanged; its NUL line separator supplies the last byte of each member.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"member": gzip_member(record.as_py())[:-1]}
            for batch in batches
            for record in batch["record"]
        )
        return to_record_batches(rows, pa.schema({"member": pa.binary()}), "member")

    members = (
        records.select("record")
        .mapInArrow(compress, "member binary")
        .select(F.col("member").cast("string"))
    )
    members.write.options(lineSep="\0", maxRecordsPerFile=0, compression="none").text(
        output_dir
    )
    file_system, hadoop_path = folders.resolve_hadoop_path(
        records.sparkSession, output_dir
    )
    for status in file_system.listStatus(hadoop_path):
        if (name := status.getPath().getName()).endswith(".txt"):
            if not file_system.rename(
                status.getPath(),
                hadoop_path.suffix(f"/{name.removesuffix('.txt')}{suffix}"),
            ):
                raise OSError(
                    f"Could not give {name} in {output_dir} the suffix {suffix}"
                )


def _read_archives(
    spark: SparkSession,
    path: str,
    parse: Callable[[bytes], Iterator[dict]],
    fields_ddl: str,
    payloads: bool,
) -> DataFrame:
    schema = StructType.fromDDL(
        f"file string, offset long, {fields_ddl}, {_BLOCK_SCHEMA}{', payload binary' * payloads}"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            (name.as_py(), data.as_py())
            for batch in batches
            for name, data in zip(*batch.columns)
        )
        rows = (
            {"file": name, **record}
            for name, content in files
            for record in parse(content)
        )
        return to_record_batches(rows, arrow_schema, "payload")

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.select("path", "content").mapInArrow(parse_files, schema)


def _with_warc_metadata(records: DataFrame) -> DataFrame:
    """Add the metadata that WARC requires and ARC lacks. Record ids are deterministic for a given file."""
    # Build a name-based UUID from the hash, setting the version and variant digits.
    name_hash = F.sha1(F.concat_ws(" ", "file", "offset", "block_digest"))
    record_id = F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )
    captured_iso = F.regexp_replace(
        F.rpad("captured", 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    date = F.when(
        captured_iso.try_cast("timestamp").isNotNull(), captured_iso
    ).otherwise("1970-01-01T00:00:00Z")
    record_type = (
        F.when(F.col("url").startswith("filedesc:"), "warcinfo")
        .when(F.length("http_head") > 0, "response")
        .when(F.col("url").isNotNull(), "resource")
    )
    url = F.regexp_replace("url", r"\s", "%20")
    return records.withColumns(
        {"record_id": record_id, "date": date, "record_type": record_type, "url": url}
    )


def _serialize_warc_record() -> Column:
    """Return an expression that serializes a WARC record. A revisit keeps its own HTTP headers and omits the payload."""
    record_type = F.col("record_type")
    is_revisit = record_type == "revisit"
    is_capture = record_type != "warcinfo"
    is_http = record_type.isin("response", "revisit")
    declared_type = F.regexp_extract("content_type", r"^[\w.+-]+/[\w.+-]+", 0)
    block_digest = F.when(is_revisit, F.col("head_digest")).otherwise(
        F.col("block_digest")
    )
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.when(is_capture, F.col("url")),
        "WARC-IP-Address": F.when(
            is_capture & ~F.col("ip").isin("0.0.0.0", "0", "-"), F.col("ip")
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.col("original.date"),
        "WARC-Truncated": F.when(F.col("problem") == "truncated", "unspecified"),
        "WARC-Payload-Digest": F.when(
            is_capture, F.concat(F.lit("sha1:"), "payload_digest")
        ),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), block_digest),
        "Content-Type": F.when(is_http, "application/http; msgtype=response").when(
            declared_type != "", declared_type
        ),
        "Content-Length": F.length("http_head")
        + F.when(is_revisit, 0).otherwise(F.col("payload_bytes")),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    warc_header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *header_lines, F.lit("\r\n")
    ).cast("binary")
    return F.concat(
        warc_header,
        "http_head",
        F.when(is_revisit, b"").otherwise(F.col("payload")),
        F.lit(b"\r\n\r\n"),
    )
