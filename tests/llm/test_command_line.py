"""Tests for the corpus jobs' command-line interface."""

import pytest

from earlytally import cli
from earlytally.llm.catalog import CORPUS_PROGRAM
from earlytally.llm.warc_files import read_warc
from tests.llm.test_warc import PAGE, make_response_record, serialized


@pytest.mark.parametrize("name", CORPUS_PROGRAM.jobs())
def test_help_shows_job_description(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"], CORPUS_PROGRAM)
    assert (
        CORPUS_PROGRAM.jobs()[name].__doc__.splitlines()[0] in capsys.readouterr().out
    )


def test_converts_archive_and_saves_index(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    (tmp_path / "in.warc").write_bytes(serialized(make_response_record(1, PAGE)))
    options = ["--out-dir", f"{tmp_path}/out", "--save", f"{tmp_path}/index"]
    cli.main(["convert_archive", f"{tmp_path}/in.warc", *options], CORPUS_PROGRAM)
    assert read_warc(spark, f"{tmp_path}/out/conversion").first().block == b"One two!"
    index = spark.read.parquet(f"{tmp_path}/index").select("record_type", "refers_to")
    assert sorted(index.collect()) == [
        ("conversion", "<urn:test:1>"),
        ("metadata", "<urn:test:1>"),
    ]
