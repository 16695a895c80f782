"""The published files, read as a web page would read them."""

import json
import logging
from pathlib import Path

import pytest

from earlytally.analysis.reminders import outstanding_voter_list
from earlytally.dashboard.archive import (
    backfill_daily_reports,
    backfill_precinct_reports,
)
from earlytally.dashboard.pages import publish_pinned_tables
from earlytally.dashboard.tables import search_counties, select_county
from earlytally.definitions import load_definition
from earlytally.plans.elections import NoElectionError
from earlytally.storage.archive import Archive
from tests import worked_example as example
from tests.compare import assert_matches_definition, assert_same_rows, query
from tests.stops import get_file_mtimes, stopped_at


def load(path: Path):
    return json.loads(path.read_text(encoding="utf-8"))


def values(records: list[dict]) -> list[tuple]:
    return [tuple(record.values()) for record in records]


@pytest.mark.parametrize(("publish", "folder"), [(publish_pinned_tables, "site")])
def test_voter_lists_cannot_be_written_into_a_published_folder(
    spark, example_dir, tmp_path, publish, folder
):
    publish(spark, example_dir, out_dir=tmp_path)
    with pytest.raises(ValueError, match="inside the public dashboard"):
        outstanding_voter_list(
            spark, example_dir, out_dir=tmp_path / folder / "work" / "lists"
        )


def test_tables_come_total_first_and_in_name_order(spark, example_dir):
    shown = select_county(spark, example_dir, county="Alder").collect()
    assert [row[:3] for row in shown] == [
        (0, True, None),
        (1, False, "P1"),
        (2, False, "P2"),
    ]
    assert shown[0][3:] == example.EXPECTED_COUNTY_ROWS[0][1:]

    found = search_counties(spark, example_dir, texts=["IRC", "_", "IRC"]).collect()
    names = [(row.SearchText, row.CountyName, row.VotedCount) for row in found]
    assert names == [("IRC", None, 3), ("IRC", "Birch", 3), ("_", None, 0)]


def test_index_leads_to_one_array_per_table(spark, odd_dir, example_dir, tmp_path):
    site = tmp_path / "site"

    def published() -> dict:
        files = {
            entry["TableCounty"]: site / entry["File"]
            for entry in load(site / "index.json")
        }
        assert set(files.values()) == set(site.glob("*/*.json"))
        return {county: load(file) for county, file in files.items()}

    publish_pinned_tables(spark, odd_dir, out_dir=tmp_path)
    tables = published()
    assert {None, "", "Brelamoor", "BRELAMOOR"} < set(tables)
    for rows in tables.values():
        assert [row["RowNo"] for row in rows] == list(range(len(rows)))
    every_row = values([row for rows in tables.values() for row in rows])
    assert_same_rows(
        every_row, query(odd_dir, load_definition("publish_pinned_tables"))
    )

    rerun = publish_pinned_tables(spark, example_dir, out_dir=tmp_path)
    assert set(published()) == {None, "Alder", "Birch"}
    assert len(list((tmp_path / "earlier").glob("tables-release-*/*.json"))) == len(
        tables
    )
    assert_matches_definition(rerun, "publish_pinned_tables", example_dir)


@pytest.mark.parametrize(
    "backfill", [backfill_precinct_reports, backfill_daily_reports]
)
def test_archive_is_completed_and_rerun_by_election(
    spark, odd_dir, empty_dir, tmp_path, backfill
):
    def elections(archive) -> set[str]:
        return {row.ElectionName for row in archive.collect()}

    assert elections(backfill(spark, odd_dir, out_dir=tmp_path, election="Spring")) == {
        "Spring"
    }
    with stopped_at("/Winter-"):
        backfill(spark, odd_dir, out_dir=tmp_path, only_missing=True)
    before = get_file_mtimes(tmp_path)
    complete = backfill(spark, odd_dir, out_dir=tmp_path, only_missing=True)
    assert_matches_definition(complete, backfill.__name__, odd_dir)
    archived = elections(complete)

    assert before.items() <= get_file_mtimes(tmp_path).items()
    added = [
        path
        for path in get_file_mtimes(tmp_path)
        if path not in before and path.suffix == ".json"
    ]
    records = [
        json.loads(line) for path in added for line in path.read_bytes().splitlines()
    ]
    assert {record["ElectionName"] for record in records} == {"Winter"}
    assert all(list(record) == complete.columns for record in records)

    others = {
        p: time
        for p, time in get_file_mtimes(tmp_path).items()
        if "/Spring-" not in str(p)
    }
    backfill(spark, odd_dir, out_dir=tmp_path, election="Spring")
    plain = spark.read.schema(complete.schema).json(
        str(tmp_path), recursiveFileLookup=True
    )
    assert_matches_definition(plain, backfill.__name__, odd_dir)
    assert others.items() <= get_file_mtimes(tmp_path).items()

    with pytest.raises(NoElectionError):
        backfill(spark, odd_dir, out_dir=tmp_path, election="Sprung")
    assert len(list(tmp_path.iterdir())) == len(archived)
    winter = Archive(spark, str(tmp_path), complete.drop("ElectionName").schema).read(
        "Winter"
    )
    assert (elections(winter), len(winter.inputFiles())) == ({"Winter"}, 1)

    emptied = backfill(spark, empty_dir, out_dir=tmp_path, election="Spring")
    assert elections(emptied) == archived - {"Spring"}
