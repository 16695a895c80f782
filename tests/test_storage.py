"""Tests for table storage and the shared scratch directory."""

from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from earlytally.operators.small import literal_frame
from earlytally.schemas import LONG, TEXT, schema_of
from earlytally.scratch import resolve_output_dir, get_scratch_dir
from earlytally.storage.tables import KeyedTable, PartitionedTable, Table
from tests.compare import assert_same_rows
from tests.settings import settings
from tests.stops import get_file_mtimes, stopped_at

NAME_VALUE_SCHEMA = schema_of(name=TEXT, value=LONG)


@pytest.fixture
def pairs(spark):
    return lambda *rows: literal_frame(spark, NAME_VALUE_SCHEMA, rows)


def test_uncommitted_write_is_ignored_and_later_superseded(spark, pairs, tmp_path):
    table = Table(spark, str(tmp_path), NAME_VALUE_SCHEMA)
    assert not table.exists() and table.read().isEmpty()
    table.replace(pairs(("a", 1)))
    with stopped_at("_COMMITTED"):
        table.replace(pairs(("a", 2)))
    previous_df = table.read()
    assert table.superseded() == []

    table.replace(previous_df.withColumn("value", col("value") + 2))
    assert (previous_df.collect(), table.read().collect()) == ([("a", 1)], [("a", 3)])
    assert [Path(path).name for path in table.superseded()] == [
        "000001-full",
        "000002-full",
    ]


def test_append_skips_replayed_batch_and_rejects_older_batch(spark, pairs, tmp_path):
    table = Table(spark, str(tmp_path), NAME_VALUE_SCHEMA)
    for batch_id in (0, 0, 1, 1):
        table.append(pairs(("a", batch_id)), batch_id)
    assert_same_rows(table.read().collect(), [("a", 0), ("a", 1)])
    with pytest.raises(RuntimeError, match="past batch 0"):
        table.append(pairs(("b", 0)), 0)


def test_partition_values_can_be_arbitrary_strings(spark, pairs, tmp_path):
    names = [
        None,
        "",
        " ",
        "a",
        "A",
        "a/b",
        "a:b",
        "..",
        "007",
        "none",
        "é" * 500,
        "{*}[?]",
    ]
    table = PartitionedTable(spark, str(tmp_path), NAME_VALUE_SCHEMA, stored_by="name")
    table.replace(pairs(*[(name, 1) for name in names]))
    assert len({path.name.lower() for path in tmp_path.glob("*/folder=*")}) == len(
        names
    )

    mtimes_before = get_file_mtimes(tmp_path)
    table.append(pairs(("a", 2), ("a", 2), ("", 2)))
    unchanged_rows = [(name, 1) for name in names if name not in ("a", "")]
    assert_same_rows(
        table.read().collect(), [*unchanged_rows, ("a", 2), ("a", 2), ("", 2)]
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


@pytest.mark.parametrize(("kind", "values"), [(Table, [1, 3]), (PartitionedTable, [3])])
def test_read_part_prunes_other_partitions(spark, pairs, tmp_path, kind, values):
    table = kind(spark, str(tmp_path), NAME_VALUE_SCHEMA, stored_by="name")
    table.replace(pairs(("a/b", 1), ("other", 2), (None, 5)))
    table.append(pairs(("a/b", 3), ("other", 4)))
    partition_df = table.read_part("a/b")
    assert sorted(row.value for row in partition_df.collect()) == values
    assert len(partition_df.inputFiles()) == len(values)
    assert table.read_part(None).collect() == [(None, 5)]
    assert table.read_part("absent").isEmpty()


def test_upserts_match_dict_updates_across_compactions(spark, pairs, tmp_path):
    table = KeyedTable(spark, str(tmp_path), NAME_VALUE_SCHEMA, ["name"], max_appends=2)
    upserts = [
        {"a": 1, None: 1, "": 1, "gone": None},
        {"a": 2, None: None},
        {"b": 3, "a": None},
        {None: 4, "": None},
        {"a": 5},
    ]
    expected = {}
    for batch_id, changes in enumerate(upserts):
        table.append(pairs(*changes.items()), batch_id)
        expected |= changes
        assert_same_rows(table.read().collect(), expected.items())
        matched_rows = table.rows_for(pairs(("a", 0), (None, 0))).collect()
        assert_same_rows(
            matched_rows, [pair for pair in expected.items() if pair[0] in ("a", None)]
        )
    assert len(table.superseded()) == 6
    assert max(path.name for path in tmp_path.iterdir()) == "000007-full-batch4"


def test_keyed_table_replace_writes_files_with_disjoint_key_ranges(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), NAME_VALUE_SCHEMA, ["name"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.replace(
            spark.range(4000).selectExpr("md5(string(id)) AS name", "id AS value")
        )
    file_stats_df = (
        table.read().groupBy(input_file_name()).agg(F.min("name"), F.max("name"))
    )
    key_ranges = sorted((low, high) for _, low, high in file_stats_df.collect())
    assert len(key_ranges) > 1
    assert all(high < low for (_, high), (low, _) in pairwise(key_ranges))


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (
        Path(resolve_output_dir(spark, None, "job")) for _ in range(2)
    )
    assert first_dir != second_dir
    assert first_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
