"""Read cost and persisted state of the daily incremental refresh. All test data is synthetic."""

from datetime import datetime

from earlytally.dashboard.maintained import refresh_from_maintained_list
from earlytally.loading.ballot_list import open_ballot_records
from earlytally.loading.voter_file import merge_voter_updates
from earlytally.operators.joins import filter_by_keys
from earlytally.schemas import VOTER_UPDATES_SCHEMA
from earlytally.scratch import stage
from earlytally.sources.folder import read_tables
from earlytally.storage.tables import KeyedTable
from tests.compare import assert_same_rows
from tests.made_up import generate_edge_case_tables, write_tables
from tests.test_batch_cost import count_rows_read
from tests.worked_example import make_march_datetime

ROWS = 40_000


def make_change(
    change_id: int,
    record_id: int | None,
    changed_at: datetime | None,
    arrived_at: datetime | None,
):
    ballot = (
        f"v{record_id}",
        "Spring",
        "Marked",
        make_march_datetime(1),
        "True",
        "X",
        "P1",
    )
    return (change_id, record_id, "U", changed_at, arrived_at, *ballot)


def test_daily_refresh_reads_change_log_incrementally(spark, tmp_path):
    days = [make_march_datetime(2), make_march_datetime(4), make_march_datetime(6)]
    changes = [
        make_change(n, n % 600, days[n % 7 % 3], days[n % 7 % 3]) for n in range(ROWS)
    ]
    empty_tables = dict.fromkeys(
        ["ballot_lines", "voters", "voter_updates", "localities"], ()
    )
    data_dir = write_tables(
        tmp_path, ballot_changes=changes, elections=[], **empty_tables
    )
    rows_read = count_rows_read(
        spark, lambda: refresh_from_maintained_list(spark, data_dir, mornings=days)
    )
    assert ROWS <= rows_read < 5 * ROWS


def test_incremental_runs_match_single_run_with_late_and_edge_case_rows(
    spark, tmp_path
):
    tables = generate_edge_case_tables(seed=6)
    tables["ballot_changes"] += [
        make_change(1000, None, make_march_datetime(2), make_march_datetime(2)),
        make_change(1001, None, make_march_datetime(1), make_march_datetime(25)),
        make_change(1002, 500, None, make_march_datetime(20)),
        make_change(1003, 501, make_march_datetime(2), None),
    ]
    null_id_updates = [
        (1000 + day, "U", make_march_datetime(day), None, 1, "Alder", "P1", "sd", 1.0)
        for day in (5, 25)
    ]
    tables["voter_updates"] += [
        (1000, "D", None, *tables["voters"][0]),
        *null_id_updates,
        *null_id_updates,
    ]
    initial_tables = {
        name: tables[name][::2] for name in ("ballot_changes", "voter_updates")
    }

    def run_refresh(inputs: dict, out_name: str, *run_times: datetime) -> list[list]:
        data_dir = write_tables(tmp_path / "data", **inputs)
        out_dir = tmp_path / out_name
        fields = refresh_from_maintained_list(
            spark, data_dir, out_dir=out_dir, mornings=run_times
        )
        voter_file_dir = f"{out_dir}/voter_file"
        stored_tables = [
            open_ballot_records(spark, f"{out_dir}/ballot_records"),
            KeyedTable(
                spark,
                f"{voter_file_dir}/voters",
                VOTER_UPDATES_SCHEMA,
                ["state_file_id"],
            ),
            KeyedTable(
                spark,
                f"{voter_file_dir}/updates_without_id",
                VOTER_UPDATES_SCHEMA,
                ["update_id"],
            ),
        ]
        latest_fields = fields.filter(f"run_no = {len(run_times)}").drop("run_no")
        return [
            latest_fields.collect(),
            *(table.read().collect() for table in stored_tables),
        ]

    run_refresh(tables | initial_tables, "in_turn", make_march_datetime(10))
    same_second = make_march_datetime(20).replace(microsecond=1)
    incremental_results = run_refresh(
        tables,
        "in_turn",
        make_march_datetime(10),
        make_march_datetime(20),
        same_second,
        make_march_datetime(30),
    )
    for actual, expected in zip(
        incremental_results,
        run_refresh(tables, "at_once", make_march_datetime(30)),
        strict=True,
    ):
        assert expected
        assert_same_rows(actual, expected)


def test_dated_updates_are_merged_without_reading_the_master_records(spark, tmp_path):
    voters = [(f"{n:09d}", n, "Alder", "P1", "sd", 1.0) for n in range(ROWS)]
    deletes = [(n, "D", make_march_datetime(1), *voters[n]) for n in range(0, ROWS, 50)]
    data_dir = write_tables(tmp_path / "data", voters=voters, voter_updates=deletes)
    voters, updates = read_tables(spark, data_dir, "voters", "voter_updates")

    def merge(updates_df):
        return merge_voter_updates(voters, updates_df, str(tmp_path), dated=True)

    assert merge(updates.limit(0)).count() == ROWS
    assert len(list((tmp_path / "voters").iterdir())) == 1
    assert count_rows_read(spark, lambda: merge(updates)) < ROWS / 4
    assert merge(updates).count() == ROWS - len(deletes)


def test_filter_by_keys_scans_large_batch_once(spark):
    batch = stage(spark.range(ROWS))
    assert (
        count_rows_read(spark, lambda: filter_by_keys(batch, batch, ["id"]))
        < 1.5 * ROWS
    )


def test_filter_by_keys_finds_keys_after_many_duplicates(spark):
    batch = spark.range(ROWS).selectExpr(
        f"nullif(greatest(id, {ROWS - 3}), {ROWS - 1}) AS id"
    )
    df = spark.range(ROWS).selectExpr("nullif(id, 0) AS id")
    matched_rows = filter_by_keys(df, batch, ["id"]).collect()
    assert_same_rows(matched_rows, [(None,), (ROWS - 3,), (ROWS - 2,)])
