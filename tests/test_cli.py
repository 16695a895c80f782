"""Tests for the command-line interface."""

from datetime import date, datetime

import pytest

from earlytally import cli
from earlytally.catalog import JOBS
from tests.made_up import write_tables

FIXED_NOW = datetime(2031, 5, 4, 3, 2)


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda app_name: spark)
    return cli.main


def parse_cli_args(*argv: str):
    return cli.build_parser(FIXED_NOW).parse_args(argv)


def test_help_describes_every_job(capsys):
    parser = cli.build_parser(FIXED_NOW)
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out
        assert name in parser.format_help()


def test_parses_list_pair_and_flag_options():
    args = parse_cli_args(
        "search_precincts", "data", "--searches", "a", "b", "--searches", "c", ""
    )
    assert args.searches == [["a", "b"], ["c", ""]]
    assert parse_cli_args(
        "party_threshold_sweep", "data", "--cutoffs", "45"
    ).cutoffs == [45]
    assert parse_cli_args(
        "backfill_daily_reports", "data", "--only-missing"
    ).only_missing


def test_invalid_input_exits_with_error_message(main, tmp_path):
    with pytest.raises(
        SystemExit, match="active_election: no row of the ballot list names"
    ):
        main(["active_election", write_tables(tmp_path, ballots=[])])
