"""Shuffle cost of publishing dashboards for all elections. All test data is synthetic."""

import json
import random
from pathlib import Path

from pyspark.sql.functions import col

from earlytally.dashboard.editions import publish_election_dashboards
from earlytally.plans.ballots import repartition_by_voter, kept_records
from earlytally.sources.folder import read_table
from tests.compare import assert_same_rows
from tests.made_up import CALENDAR, HOT_ID, write_tables
from tests.settings import settings
from tests.worked_example import make_march_datetime

NUM_VOTERS = 10_000


def total_shuffled_rows(spark) -> int:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    (event_log,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    with event_log.open("rb") as events:
        stages = [
            json.loads(line)
            for line in events
            if b"SparkListenerStageCompleted" in line
        ]
    return sum(
        metric["Value"]
        for stage in stages
        for metric in stage["Stage Info"]["Accumulables"]
        if metric["Name"] == "internal.metrics.shuffle.write.recordsWritten"
    )


def test_each_ballot_and_voter_is_shuffled_once(spark, tmp_path):
    rng = random.Random(0)
    voters = [(f"v{n}", n, "Alder", f"P{n % 50}", "sd", 1.0) for n in range(NUM_VOTERS)]
    ballots = [
        (
            f"v{n}",
            election,
            "Marked",
            make_march_datetime(rng.randint(1, 31)),
            "True",
            "X",
            "P1",
        )
        for n in range(NUM_VOTERS)
        for election in ("Spring", "Autumn")
    ]
    tables = {"localities": [], "elections": CALENDAR}
    data_dir = write_tables(tmp_path, ballots=ballots, voters=voters, **tables)
    shuffled_before = total_shuffled_rows(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        publish_election_dashboards(spark, data_dir)
    num_input_rows = len(ballots) + len(voters)
    assert (
        num_input_rows
        <= total_shuffled_rows(spark) - shuffled_before
        < 1.1 * num_input_rows
    )


def test_repartition_preserves_deduplication_of_null_and_duplicate_ids(spark, odd_dir):
    ballots = read_table(spark, odd_dir, "ballots")
    deduplicated = kept_records(repartition_by_voter(ballots))
    assert_same_rows(deduplicated.collect(), kept_records(ballots).collect())
    assert repartition_by_voter(ballots.limit(0)).isEmpty()


def test_hot_id_is_deduplicated_before_repartitioning(spark, odd_dir, heavy_keys):
    ballots = read_table(spark, odd_dir, "ballots")
    repartitioned = repartition_by_voter(ballots)
    deduplicated = kept_records(ballots)
    is_hot = col("identification_number") == HOT_ID
    assert_same_rows(
        repartitioned.filter(is_hot).collect(), deduplicated.filter(is_hot).collect()
    )
    assert_same_rows(kept_records(repartitioned).collect(), deduplicated.collect())


def test_joining_fields_to_election_names_avoids_sort_merge_join(spark, odd_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        fields = publish_election_dashboards(spark, odd_dir)
        plan = fields._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    election_names = {
        row.election_name for row in read_table(spark, odd_dir, "ballots").collect()
    }
    assert {row.election_name for row in fields.collect()} == election_names - {None}
