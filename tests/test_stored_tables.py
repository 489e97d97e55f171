"""Writes to stored tables are atomic, and labelled writes are idempotent."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from grainbook.operators.frames import run_concurrently
from grainbook.sources import stored
from grainbook.sources.scratch import materialize, new_scratch_path, temporary_results
from grainbook.sources.stored import (
    KeyedTable,
    AppendOnlyTable,
    Partitioning,
    StoredTable,
)
from tests.support.compare import collect_tuples
from tests.support.stops import INJECTED_FAILURE_MESSAGE, stopping_after


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT bigint(id) AS id, string(name) AS name FROM VALUES {values} t(id, name)"
    )


def test_failed_write_is_not_visible_and_does_not_block_next_write(spark, target, rows):
    table = StoredTable(spark, target)
    table.replace(rows("(1, 'old')"))
    with stopping_after(0), pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        table.replace(rows("(1, 'half')"))
    assert collect_tuples(StoredTable(spark, target).read()) == [(1, "old")]
    table.replace(table.read().selectExpr("id + 1 AS id", "name"))
    assert collect_tuples(StoredTable(spark, target).read()) == [(2, "old")]


def test_reading_missing_table_raises(spark, target):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, target).read()


def test_labelled_write_is_idempotent_and_returns_original_rows(spark, target, rows):
    table = AppendOnlyTable(spark, target, ("id",))
    table.append(rows("(1, 'first')"), "night-1")
    assert (
        collect_tuples(table.append(rows("(1, 'second')"), "night-1"))
        == collect_tuples(table.read())
        == [(1, "first")]
    )


def test_label_must_be_valid_directory_name(spark, target, rows):
    with pytest.raises(ValueError, match="label"):
        AppendOnlyTable(spark, target).append(rows("(1, 'a')"), "../2025/01")


def test_append_only_table_deduplicates_redelivered_rows(spark, target, rows):
    table = AppendOnlyTable(spark, target, ("id",))
    table.append(rows("(1, 'a'), (3, 'c')"))
    assert collect_tuples(
        table.first_deliveries(rows("(2, 'b'), (2, 'b'), (3, 'c')"))
    ) == [(2, "b")]
    assert collect_tuples(table.first_deliveries(rows("(1, 'a')").limit(0))) == []


def test_merge_replaces_all_rows_per_key_including_null_keys(spark, target, rows):
    table = KeyedTable(spark, target, ("id",))
    table.replace(rows("(1, 'a'), (1, 'a again'), (2, 'b'), (3, 'c'), (NULL, 'none')"))
    table.upsert(
        rows("(1, 'A'), (2, 'gone'), (NULL, 'None')").selectExpr(
            "*", "id <=> 2 AS gone"
        ),
        delete_if="gone",
    )
    table.exchange(rows("(3, 'c'), (1, 'A')"), rows("(1, 'AA'), (4, 'd')"))
    expected = [(None, "None"), (1, "AA"), (4, "d")]
    assert collect_tuples(KeyedTable(spark, target, ("id",)).read()) == expected

    load_number = table.load_number()
    table.compact()
    assert (
        collect_tuples(table.read()) == expected and table.load_number() == load_number
    )
    assert len(table.superseded_folders()) == 3
    assert all("compacted" in path for path in table.read().inputFiles())


def test_auto_compaction_preserves_write_labels(spark, target, rows, monkeypatch):
    monkeypatch.setattr(stored, "COMPACT_EVERY", 3)
    for batch_id in (1, 2, 3, 3, 4):
        appended = AppendOnlyTable(spark, target, ("id",)).append(
            rows(f"({batch_id}, 'x')"), f"night-{batch_id}"
        )
        assert collect_tuples(appended) == [(batch_id, "x")]
    table = AppendOnlyTable(spark, target, ("id",))
    assert (
        collect_tuples(table.read(), "id") == [(1,), (2,), (3,), (4,)]
        and len(table.superseded_folders()) == 3
    )


def test_partitioned_table_preserves_column_order_and_allows_empty_writes(
    spark, tmp_path, rows
):
    path = str(tmp_path / "odd [name] {here}")
    table = KeyedTable(
        spark, path, ("name",), Partitioning("id", "id", "id bigint, name string")
    )
    assert collect_tuples(table.replace(rows("(1, 'a')").limit(0))) == []
    table.upsert(rows("(1, 'a'), (2, 'b')"))
    table.upsert(rows("(NULL, 'b')"))
    assert collect_tuples(table.read()) == [(None, "b"), (1, "a")]
    assert len(list(Path(path).glob("part=*/id=*"))) == 3


def test_scratch_space_uses_session_checkpoint_dir(spark):
    new_scratch_path(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cleanup_removes_only_temporary_results(spark):
    retained_df = materialize(spark.range(3))
    with temporary_results(spark):
        (temp_files,) = run_concurrently(
            spark, lambda: materialize(retained_df).inputFiles()
        )
    assert retained_df.count() == 3
    assert temp_files and not any(
        Path(urlparse(path).path).exists() for path in temp_files
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark)
