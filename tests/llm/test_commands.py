"""Tests for the corpus tools CLI."""

from shelfrank.llm.__main__ import main


def test_report_command_writes_and_prints_report(spark, sample_dir, tmp_path, capsys):
    main(["report", "token_counts", sample_dir, str(tmp_path / "report")])
    report, docs = (
        spark.read.parquet(path)
        for path in (str(tmp_path / "report"), f"{sample_dir}/documents.parquet")
    )
    assert report.count() == docs.count() and "n_tokens" in capsys.readouterr().out


def test_convert_command_writes_warc_and_prints_counts(spark, tmp_path, capsys):
    # A synthetic capture.
    (tmp_path / "old.arc").write_text(
        "ftp://a.test/readme 192.0.2.7 19990101000000 text/plain 2\nhi\n"
    )
    main(["convert", str(tmp_path / "old.arc"), str(tmp_path / "warc")])
    assert (
        list(tmp_path.glob("warc/*.warc.gz")) and "resource" in capsys.readouterr().out
    )
