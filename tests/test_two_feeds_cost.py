"""Test the number of rows read by a two-feed micro-batch. All test data is synthetic."""

from earlytally.streaming.reports import stream_county_report_two_feeds
from tests.made_up import write_tables
from tests.test_batch_cost import count_rows_read
from tests.worked_example import make_march_datetime

NUM_DELIVERIES = 1_000


def test_feeds_with_null_and_duplicate_ids_are_scanned_at_most_twice(spark, tmp_path):
    ballot_changes = [
        (
            n,
            n,
            "I",
            make_march_datetime(1),
            make_march_datetime(1),
            voter_id,
            "Spring",
            "Marked",
            make_march_datetime(1),
            "True",
            "X",
            "P1",
        )
        for n, voter_id in enumerate(["moved", "removed", "blanked", None])
    ]
    voter_updates = [
        (1, "U", make_march_datetime(2), "moved", 1, "Cedar", "P1", "sd", 1.0),
        (2, "U", make_march_datetime(3), "moved", 1, "Birch", "P1", "nd", float("nan")),
        (3, "D", make_march_datetime(3), "removed", 1, "Alder", "P1", "sd", 1.0),
        (4, "U", make_march_datetime(3), "blanked", None, None, None, None, None),
        (5, "U", make_march_datetime(3), None, 1, "Cedar", "P1", "sd", 1.0),
    ]
    data_dir = write_tables(
        tmp_path,
        ballot_changes=ballot_changes * NUM_DELIVERIES,
        voter_updates=voter_updates * 2,
        voters=[
            (voter_id, 1, "Alder", "P1", "sd", 1.0)
            for voter_id in ("moved", "removed", "blanked")
        ],
        localities=[("X", "Office")],
    )
    county_rows = []

    def run_stream() -> None:
        report_df = stream_county_report_two_feeds(spark, data_dir)
        county_rows.extend(
            report_df.select("CountyName", "UnknownVotedCount", "VotedCount").collect()
        )

    num_input_rows = NUM_DELIVERIES * len(ballot_changes) + 2 * len(voter_updates)
    assert num_input_rows <= count_rows_read(spark, run_stream) < 2.1 * num_input_rows
    assert county_rows == [("Birch", 1, 1), ("Office", 3, 3)]
