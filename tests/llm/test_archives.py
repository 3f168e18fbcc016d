"""ARC to WARC conversion tests that parse the output without Spark. All captures and corruption are synthetic."""

import gzip
import hashlib
import re
import uuid
from base64 import b32encode

import pytest

from shelfrank.llm.archives import convert_arc, read_warc
from shelfrank.llm.kernels.records import arc_records, gzip_member
from tests.support import collect_tuples

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# A payload containing every byte value, plus sequences that look like record headers.
ADVERSARIAL_PAYLOAD = (
    bytes(range(256))
    + b"\n\nhttp://fake.test/ 1.1.1.1 19990101000000 text/html 5\r\n\r\nWARC/1.1\r\n"
)


def make_arc_record(version, url, date, block, content_type="text/html"):
    v2_fields = " 200 - - 123 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_records(version, *captures):
    file_header = make_arc_record(
        version,
        "filedesc://old.arc",
        "19960923142103",
        b"%d 0 test\nURL etc\n" % version,
        "text/plain",
    )
    return [file_header, *(make_arc_record(version, *capture) for capture in captures)]


def digest(data):
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def read_warc_records(folder):
    """Yield (headers, block) for each WARC record, strictly validating the record framing."""
    remaining = b"".join(
        gzip.decompress(path.read_bytes()) for path in folder.glob("*.warc.gz")
    )
    while remaining:
        raw_headers, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = raw_headers.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        assert version == "WARC/1.1" and remaining[length : length + 4] == b"\r\n\r\n"
        yield headers, remaining[:length]
        remaining = remaining[length + 4 :]


@pytest.fixture(scope="module")
def arc_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("arc")
    v1_records = make_arc_records(
        1,
        ("http://a.test/copy", "20010203040506", HTTP_HEADER + ADVERSARIAL_PAYLOAD),
        (
            "http://a.test/with space",
            "20011302000000",
            HTTP_HEADER,
            "text/html; charset=x",
        ),
        ("dns:a.test", "200102030405", b"a.test. IN A 192.0.2.7", "text/dns"),
    )
    duplicates = [("http://b.test/", "20020101000000", HTTP_HEADER)] * 2
    v2_records = make_arc_records(
        2,
        ("http://b.test/first", "19991231235959", HTTP_HEADER + ADVERSARIAL_PAYLOAD),
        *duplicates,
    )
    (folder / "one.arc").write_bytes(b"".join(v1_records))
    (folder / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    (folder / "empty.arc").write_bytes(b"")
    return str(folder)


def test_converts_arc_v1_and_v2_to_valid_warc(spark, arc_dir, tmp_path):
    manifest = convert_arc(spark, arc_dir, str(tmp_path / "warc"))
    records = list(read_warc_records(tmp_path / "warc"))
    record_types = sorted(
        (headers["WARC-Record-ID"], headers["WARC-Type"]) for headers, _ in records
    )
    assert (
        collect_tuples(manifest, "record_id", "record_type") == record_types
        and len(dict(record_types)) == 8
    )
    assert {
        uuid.UUID(re.fullmatch("<urn:uuid:(.*)>", record_id)[1]).version
        for record_id, _ in record_types
    } == {5}
    assert all(
        headers["WARC-Block-Digest"] == digest(block) for headers, block in records
    )

    by_url = {
        headers.get("WARC-Target-URI"): (headers, block) for headers, block in records
    }
    assert {
        url: (h["WARC-Type"], h["WARC-Date"], block)
        for url, (h, block) in by_url.items()
        if url
    } == {
        "http://b.test/first": (
            "response",
            "1999-12-31T23:59:59Z",
            HTTP_HEADER + ADVERSARIAL_PAYLOAD,
        ),
        "http://a.test/copy": ("revisit", "2001-02-03T04:05:06Z", HTTP_HEADER),
        "http://a.test/with%20space": ("response", "1970-01-01T00:00:00Z", HTTP_HEADER),
        "http://b.test/": ("revisit", "2002-01-01T00:00:00Z", HTTP_HEADER),
        "dns:a.test": ("resource", "2001-02-03T04:05:00Z", b"a.test. IN A 192.0.2.7"),
    }
    original = by_url["http://b.test/first"][0]
    revisit = by_url["http://a.test/copy"][0]
    assert (
        revisit["WARC-Refers-To"] == original["WARC-Record-ID"]
        and by_url[None][0]["WARC-Type"] == "warcinfo"
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == original["WARC-Payload-Digest"]
        == digest(ADVERSARIAL_PAYLOAD)
    )

    blocks = read_warc(spark, str(tmp_path / "warc")).selectExpr(
        "concat(http_head, payload) AS block"
    )
    assert collect_tuples(blocks) == sorted((block,) for _, block in records)
    with pytest.raises(FileExistsError):
        convert_arc(spark, arc_dir, str(tmp_path / "warc"))


def test_small_payloads_are_not_deduplicated_and_ids_are_deterministic(
    spark, arc_dir, tmp_path
):
    runs = [
        convert_arc(
            spark, arc_dir, str(tmp_path / str(min_bytes)), min_revisit_bytes=min_bytes
        )
        for min_bytes in (1, 10_000)
    ]
    assert [run.filter("record_type = 'revisit'").count() for run in runs] == [1, 0]
    assert collect_tuples(runs[0], "url", "record_id") == collect_tuples(
        runs[1], "url", "record_id"
    )


def test_reports_corrupt_records_and_converts_the_rest(spark, tmp_path):
    file_header, valid, to_truncate = make_arc_records(
        1,
        *(
            ("http://a.test/", "20010101000000", HTTP_HEADER + body)
            for body in (b"ab", b"abcd")
        ),
    )
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(
        file_header + b"not a header\nnor this\n" + valid + to_truncate[:-3]
    )
    (tmp_path / "arc" / "b.arc.gz").write_bytes(
        gzip.compress(file_header) + gzip.compress(valid)[:30]
    )
    manifest = convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert [
        row[2:]
        for row in collect_tuples(manifest, "file", "offset", "record_type", "problem")
    ] == [
        ("warcinfo", None),
        (None, "header"),
        ("response", None),
        ("response", "truncated"),
        ("warcinfo", None),
        (None, "compression"),
    ]
    assert sorted(
        "WARC-Truncated" in headers
        for headers, _ in read_warc_records(tmp_path / "warc")
    ) == [False] * 3 + [True]


def test_parses_record_larger_than_16_mb():
    payload = b"x" * (17 << 20)
    raw_records = make_arc_records(
        2,
        ("http://a.test/", "20010101000000", HTTP_HEADER + payload),
        ("dns:a", "20010101", b""),
    )
    members = list(map(gzip_member, raw_records))
    assert all(member.endswith(b"\0") for member in members)
    assert [record["payload"] for record in arc_records(b"".join(members))][1:] == [
        payload,
        b"",
    ]


def test_handles_empty_input_directory(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert (
        convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).count() == 0
    )
    assert read_warc(spark, str(tmp_path / "warc")).count() == 0
