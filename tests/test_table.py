"""Tests that table writes are atomic and never delete files that a reader may be using."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from aerostrata.operators.incremental import DuplicateKeyError
from aerostrata.sinks.scratch import materialized, new_scratch_path
from aerostrata.sinks.table import Table
from tests.support import to_multiset, make_df


def rows(*pairs):
    return make_df("id int, value bigint", pairs).coalesce(1)


@pytest.fixture
def opened(spark, tmp_path):
    """Return a factory that reopens the same table, as a new run would. Its path needs URI escaping."""
    return lambda **options: Table(spark, f"{tmp_path}/data/a table", **options)


def test_read_raises_when_table_does_not_exist(opened):
    assert not opened().exists
    with pytest.raises(FileNotFoundError):
        opened().read()


def test_replace_overwrites_rows_and_keeps_old_snapshot_readable(opened):
    old_snapshot_df = opened().replace(rows((1, 1)))
    opened().replace(rows((2, 2), (2, 2)))
    assert to_multiset(opened().read()) == {(2, 2): 2}
    assert to_multiset(old_snapshot_df) == {(1, 1): 1}


def test_append_keeps_duplicates_and_merges_metadata(opened):
    opened().append(rows((1, 1)), {"first": 1, "last": 1})
    opened().append(rows((1, 1)), {"last": 2})
    assert to_multiset(opened().read()) == {(1, 1): 2}
    assert opened().notes == {"first": 1, "last": 2}


def test_merge_upserts_full_rows_without_deleting(opened):
    opened().merge(rows((1, 1), (2, 2), (None, 0)), ["id"])
    opened().merge(rows((2, None), (3, 3), (None, 9)), ["id"])
    opened().merge(rows(), ["id"])
    assert to_multiset(opened().read()) == to_multiset(
        [(1, 1), (2, None), (3, 3), (None, 9)]
    )


def test_merge_replacing_all_rows_writes_data_once(opened):
    opened().merge(rows((1, 1), (None, 2)), ["id"])
    written_df = opened().merge(rows((1, 3), (None, 4), (2, 5)), ["id"])
    assert opened().read().inputFiles() == written_df.inputFiles()
    assert to_multiset(opened().read()) == to_multiset([(1, 3), (None, 4), (2, 5)])
    opened().merge(rows((1, 6), (2, 7), (3, 8)), ["id"])
    assert to_multiset(opened().read()) == to_multiset(
        [(1, 6), (2, 7), (3, 8), (None, 4)]
    )


def test_small_merges_are_compacted_without_rewriting_base_files(spark, opened):
    opened().merge(
        spark.range(40, numPartitions=4).selectExpr("int(id) id", "id value"), ["id"]
    )
    files_before = set(opened().read().inputFiles())
    changed_keys = (5, 15, 25, 35)
    for key in changed_keys:
        opened().merge(rows((key, -1)), ["id"])
    files_after = set(opened().read().inputFiles())
    assert files_before < files_after and len(files_after - files_before) == 1
    assert to_multiset(opened().read()) == to_multiset(
        (n, -1 if n in changed_keys else n) for n in range(40)
    )
    assert to_multiset(spark.sql(opened().as_query())) == to_multiset(opened().read())


def test_merge_with_combiners_aggregates_new_and_existing_rows(opened):
    combiners = {"value": "sum(value)"}
    opened().merge(rows((1, 1), (1, 2), (2, 5), (None, 1)), ["id"], combiners=combiners)
    opened().merge(rows((1, 10), (3, 7)), ["id"], combiners=combiners)
    assert to_multiset(opened().read()) == to_multiset(
        [(1, 13), (2, 5), (3, 7), (None, 1)]
    )
    opened().merge(rows((None, 1)), ["id"], combiners=combiners)
    assert to_multiset(opened().read()) == to_multiset(
        [(1, 13), (2, 5), (3, 7), (None, 2)]
    )
    assert len(opened().read().inputFiles()) == 1


def test_rejected_and_failed_writes_leave_table_unchanged(spark, opened):
    opened().merge(rows((1, 1)), ["id"], {"run": 1})
    failing_df = spark.range(8).selectExpr(
        "int(id) id", "if(id = 7, raise_error('no'), id) value"
    )
    with pytest.raises(DuplicateKeyError, match="id=7"):
        opened().merge(rows((7, 1), (7, 2)), ["id"], {"run": 2})
    with pytest.raises(ValueError, match="holds struct<id:int,value:bigint>"):
        opened().append(rows((2, 2)).drop("value"))
    with pytest.raises(ValueError, match="has the keys"):
        opened().append(rows((1, 2)))
    for write in (
        Table.replace,
        Table.append,
        lambda table, df: table.merge(df, ["id"]),
    ):
        with pytest.raises(PySparkException):
            write(opened(afresh=write is Table.append), failing_df)
    assert (to_multiset(opened().read()), opened().notes) == ({(1, 1): 1}, {"run": 1})


def test_task_retry_does_not_duplicate_rows(spark, opened):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    table = opened()
    table.append(
        spark.range(100, numPartitions=2).mapInArrow(fail_on_first_attempt, "id bigint")
    )
    assert (table.rows_written, to_multiset(table.read())) == (
        100,
        to_multiset(zip(range(100))),
    )


def test_second_concurrent_writer_fails(opened):
    first_writer, second_writer = opened(), opened()
    first_writer.append(rows((1, 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(rows((2, 2)))
    assert to_multiset(opened().read()) == {(1, 1): 1}


def test_full_refresh_resets_table_on_next_write(opened):
    opened().append(rows((1, 1)), {"loaded": "a"})
    opened(afresh=True).append(rows((2, 2)).drop("value"))
    assert (to_multiset(opened().read()), opened().notes, opened().version) == (
        {(2,): 1},
        {},
        2,
    )


def test_compaction_preserves_rows_and_leaves_old_directories_unreferenced(opened):
    for row_id in range(5):
        opened().append(rows((row_id, 0)))
    opened().compact(after_writes=6)
    assert opened().unused_folders() == []
    opened().compact(after_writes=5)
    assert to_multiset(opened().read()) == to_multiset(
        (row_id, 0) for row_id in range(5)
    )
    assert len(opened().read().inputFiles()) == 1
    assert [Path(directory).is_dir() for directory in opened().unused_folders()] == [
        True
    ] * 5


def test_scratch_space_uses_session_checkpoint_dir(spark):
    materialized_df = materialized(rows((1, 1)), "test")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")
