"""Test CSV line splitting, type parsing and validation. All malformed input here is synthetic."""

import gzip
from datetime import datetime, timezone

import pytest

from shelfrank.functions.parsing import parse_id, parse_price, parse_time
from shelfrank.jobs.ingestion import FileIngestor
from shelfrank.operators.cleaning import validate_events
from shelfrank.sources import event_files, schemas
from shelfrank.sources.event_files import HEADER
from tests.support import collect_dict, configured, table, collect_tuples


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


TIMESTAMP_CASES = {
    "2025-10-01 08:15:00 UTC": utc(2025, 10, 1, 8, 15),
    "  2025-10-01 08:15:00  ": utc(2025, 10, 1, 8, 15),
    "2025-10-01T08:15:00.5Z ": utc(2025, 10, 1, 8, 15, 0, 500000),
    "2025-10-01T01:15:00.000001+02:00": utc(2025, 9, 30, 23, 15, 0, 1),
    "2025-03-09 02:30:00": utc(2025, 3, 9, 2, 30),
    "2024-02-29 23:59:59-05:30": utc(2024, 3, 1, 5, 29, 59),
    **dict.fromkeys(
        [
            "2025-02-29 08:15:00",
            "2025-10-01 24:00:00",
            "2025-10-01 08:15:60",
            "0000-01-01 00:00:00",
        ]
    ),
    **dict.fromkeys(
        [
            "2025-10-01",
            "2025-10-01 08:15",
            "01/10/2025 08:15",
            "2025-10-01 08:15:00.1234567",
        ]
    ),
    **dict.fromkeys(
        [
            "2025-10-01t08:15:00",
            "2025-10-01 08:15:00 utc",
            "2025-10-01 08:15:00 CET",
            "epoch",
            " ",
        ]
    ),
}
ID_CASES = {
    **{
        " 42 ": 42,
        "+7": 7,
        "-7": -7,
        "0" * 30 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    },
    **dict.fromkeys([str(2**63), "4 2", "42x", "4.0", "1e3", "\t42", "42 ", "٤٢", "-"]),
}
PRICE_CASES = {
    **{" 2.50": 2.5, "-3": -3.0, "0": 0.0, ".5": 0.5, "5.": 5.0, "+1.5E+2": 150.0},
    **dict.fromkeys(
        ["NaN", "Infinity", "1e999", "2,50", "$2.50", "2.5d", "0x1p3", ".", "1e"]
    ),
}


@pytest.mark.parametrize(
    "reader, expected",
    [(parse_time, TIMESTAMP_CASES), (parse_id, ID_CASES), (parse_price, PRICE_CASES)],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_fields_are_parsed_strictly(spark, reader, expected, ansi):
    with configured(
        spark,
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": ansi,
        },
    ):
        input_df = table(spark, [(text,) for text in expected], "text string")
        assert (
            collect_dict(
                input_df.selectExpr("text", f"{reader('text')} AS value"),
                "text",
                "value",
            )
            == expected
        )


def test_file_reader_and_line_splitter_return_same_fields(spark, tmp_path):
    lines = [
        'a, b ,"c,d","",,é,\\,"\\",i',
        "short,line",
        "1,2,3,4,5,6,7,8,9,10",
        HEADER,
        "unit\x1fseparator",
        "#x",
    ]
    (tmp_path / "one + two%.csv").write_text(
        "\r\n".join([HEADER, "", *lines[:3], "  "]), encoding="utf-8"
    )
    (tmp_path / "three.csv.gz").write_bytes(
        gzip.compress("\n".join([HEADER, *lines[3:]]).encode())
    )
    expected_rows = [
        ("a", " b ", "c,d", None, None, "é", "\\", "\\", "i"),
        ("short", "line", *[None] * 7),
        tuple("123456789"),
        schemas.EVENT_COLUMNS,
        ("unit\x1fseparator", *[None] * 8),
        ("#x", *[None] * 8),
    ]

    raw_df = event_files.read_event_lines(spark, str(tmp_path))
    assert collect_dict(raw_df, "line", "file_name") == dict(
        zip(lines, ["one + two%.csv"] * 3 + ["three.csv.gz"] * 3)
    )
    assert collect_tuples(
        event_files.split_lines(raw_df), *schemas.EVENT_COLUMNS
    ) == sorted(expected_rows)
    assert collect_tuples(event_files.read_event_text(spark, str(tmp_path))) == sorted(
        expected_rows
    )


def test_malformed_lines_are_read_without_errors_or_data_loss(spark, tmp_path):
    lines = ["\t", "1," * 100_000, '"a,""b""",' * 100_000, "\x1f" * 100_000]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "blank header.csv").write_bytes(
        "\n".join(["", *lines, ""]).encode() + b"bad \xff"
    )
    expected_rows = [
        ("\t", *[None] * 8),
        ("1",) * 9,
        ('a,"b"',) * 9,
        (lines[3], *[None] * 8),
        ("bad \ufffd", *[None] * 8),
    ]
    assert collect_tuples(
        event_files.read_event_text(spark, str(tmp_path / "csv"))
    ) == sorted(expected_rows)

    ingestor = FileIngestor(spark, str(tmp_path / "intake"))
    ingestor.load(event_files.read_event_lines(spark, str(tmp_path / "csv")))
    assert collect_dict(ingestor.quarantine(), "line", "reason") == dict.fromkeys(
        [*lines, "bad \ufffd"], "field_count"
    )

    archive_df = table(
        spark,
        [("a.csv", *numbered_line) for numbered_line in enumerate([HEADER, *lines], 1)],
        schemas.EVENT_LINES,
    )
    event_files.export_archive(archive_df, str(tmp_path / "export"))
    assert collect_tuples(
        event_files.read_event_lines(spark, str(tmp_path / "export")), "line"
    ) == sorted(zip(lines))


def test_header_is_skipped_once_when_file_spans_partitions(spark, tmp_path):
    (tmp_path / "big.csv").write_text("\n".join([HEADER] * 501))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert event_files.read_event_text(spark, str(tmp_path)).count() == 500
        assert event_files.read_event_lines(spark, str(tmp_path)).count() == 500


def test_rejection_reason_is_first_failed_validation(spark):
    expected_reasons = {
        ",,,,,,,,": None,
        "2025-10-01 08:15:00,unheard of,1,2,,,3,4,": None,
        ",,,,,,,": "field_count",
        "never,,,,,,,,,": "field_count",
        "never,,x,x,,,x,x,": "event_time",
        ",,x,x,,,x,x,": "product_id",
        ",,,x,,,x,x,": "category_id",
        ",,,,,,x,x,": "price",
        ",,,,,,, ,": "user_id",
    }
    lines_df = table(spark, [(line,) for line in expected_reasons], "line string")
    assert (
        collect_dict(
            validate_events(event_files.split_lines(lines_df)), "line", "reason"
        )
        == expected_reasons
    )
