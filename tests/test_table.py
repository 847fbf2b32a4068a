"""Table writes are atomic and rewrite only the affected partitions."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from martsmith import scratch
from martsmith.sources.table import PartitionLayout, Table
from tests.support import row_multiset, failing, files, make_df, get_physical_plan

ID_RANGE_LAYOUT = PartitionLayout("tens", "int(id div 10)", ("id",), "rebalance")


def ids(*values):
    return make_df("id long", [(value,) for value in values])


def test_reading_before_any_load_fails(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_overwriting_table_from_itself_does_not_affect_existing_readers(table):
    original_df = table.replace(ids(1, 2)).read()
    table.replace(original_df.select((col("id") * 10).alias("id")))
    assert row_multiset(table.read()) == row_multiset([(10,), (20,)])
    assert row_multiset(original_df) == row_multiset([(1,), (2,)])


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_leaves_rows_and_metadata_unchanged(table, write):
    table.replace(ids(1), {"step": 1})
    with pytest.raises(Exception, match="stopped"):
        write(table, ids(2).union(failing(table.read())), {"step": 2})
    assert (row_multiset(table.read()), table.notes()) == (
        row_multiset([(1,)]),
        {"step": 1},
    )


def test_staged_rows_are_not_visible_until_published(table):
    staged_load = table.replace(ids(1)).stage(ids(2))
    assert (row_multiset(table.read()), row_multiset(table.read_load(staged_load))) == (
        row_multiset([(1,)]),
        row_multiset([(2,)]),
    )
    table.publish(staged_load)
    assert row_multiset(table.read()) == row_multiset([(2,)])


def test_append_rejects_schema_mismatch(table):
    with pytest.raises(ValueError, match="holds"):
        table.replace(ids(1)).append(make_df("id string", [("1",)]))


def test_partition_rewrite_preserves_files_in_other_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a b%20c"), ID_RANGE_LAYOUT).replace(
        ids(1, 11, None)
    )
    untouched_files = files(table) - files(table, 1)
    table.rewrite(table.folders(1), ids(12))
    assert len(untouched_files) == 2 and untouched_files < files(table)
    assert row_multiset(table.read()) == row_multiset([(1,), (12,), (None,)])


def test_partition_filter_prunes_partitions(spark, tmp_path):
    table = (
        Table(spark, str(tmp_path), ID_RANGE_LAYOUT)
        .replace(ids())
        .append(ids(1, 11))
        .append(ids(12))
    )
    df = table.read(col("tens") == 1)
    assert row_multiset(df) == row_multiset([(11,), (12,)])
    assert "PartitionFilters: [isnotnull(tens" in get_physical_plan(df)


def test_default_read_does_not_project_file_metadata(table):
    assert "file_path" not in get_physical_plan(table.replace(ids(1)).read())


def test_copied_table_reads_its_own_files(spark, table, tmp_path):
    table.replace(ids(1, 2)).append(ids(3))
    copied_table = Table(spark, str(shutil.copytree(table.path, tmp_path / "copy")))
    assert row_multiset(copied_table.read()) == row_multiset(table.read())
    assert all("/copy/" in file for file in files(copied_table))


def test_single_directory_access_requires_full_refresh(spark, table):
    table.append(ids(1), {"step": 1}).append(ids(2))
    with pytest.raises(ValueError, match="several loads"):
        table.folder()
    assert row_multiset(
        spark.read.parquet(table.replace(table.read()).folder())
    ) == row_multiset([(1,), (2,)])
    assert table.notes() == {"step": 1}


def test_manifest_lists_directories_rather_than_files(spark, table):
    table.replace(spark.range(40, numPartitions=40))
    assert (len(table.folders()), len(files(table))) == (1, 40)


def test_compaction_bounds_directory_and_file_counts_across_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path), PartitionLayout.by_key("id"))
    assert max(len(table.append(ids(batch)).folders()) for batch in range(50)) == 8
    assert len(files(table)) <= 8
    assert row_multiset(table.read()) == row_multiset((batch,) for batch in range(50))


def fake_session(master, checkpoint_dir):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_is_under_shared_checkpoint_dir():
    session = fake_session("yarn", "hdfs:///shared/")
    assert scratch.new_scratch_path(session, "x").startswith("hdfs:///shared/x-")


def test_scratch_path_requires_checkpoint_dir_only_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(fake_session("yarn", None), "x")
    assert scratch.new_scratch_path(fake_session("local[2]", None), "x")
