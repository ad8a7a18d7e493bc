"""Tests for storage guarantees under write failures, retries and restarts."""

import shutil
from collections import Counter
from contextlib import contextmanager
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from clickstrata import AVAILABLE_NOW, Lake, start_layers
from clickstrata.operators.layers import add_up_gold, to_gold, with_window_date
from clickstrata.plans.upkeep import clean_up_lake, find_stale_folders
from clickstrata.schemas import BRONZE_SCHEMA, GOLD_SCHEMA
from clickstrata.sources.batches import MicroBatch
from clickstrata.sources.history import (
    CURRENT_ONLY,
    DeletionIncomplete,
    RetentionPolicy,
)
from clickstrata.sources.scratch import create_scratch_folder, get_checkpoint_root
from clickstrata.sources.storage import Storage
from clickstrata.sources.stores import ConcurrentWrite
from tests.helpers import (
    NOON,
    at,
    click,
    column,
    data_files,
    append_messages,
    make_df,
    local_path,
    drop_last_commits,
    message,
    make_payload,
    reopen_lake,
)


def make_gold_df(spark, *days):
    return with_window_date(
        to_gold(make_df(spark, [click(when=at(days=day)) for day in days]))
    )


def with_task_failure(df, column_name):
    """Make `df` fail during task execution; without the shuffle it would fail during planning."""
    return df.repartition(2).withColumn(
        column_name, raise_error(lit("out of order")).cast("string")
    )


def test_append_batch_is_idempotent(spark, lake):
    df = make_df(spark, [click("a"), click("b", at(days=1))])
    lake.silver.append_batch(df, MicroBatch("stream", 0))
    reopen_lake(lake).silver.append_batch(df, MicroBatch("stream", 0))
    assert column(lake.silver.read(), "eventId") == ["a", "b"]
    lake.silver.append_batch(df, MicroBatch("stream", 1))
    assert lake.silver.read().count() == 4
    staging_paths = local_path(lake.path("silver")).glob("_staging/*")
    assert [path.name for path in staging_paths] == ["stream-1"]


@contextmanager
def only_one_file_moves(monkeypatch):
    original_rename = Storage.rename
    attempts = count()

    def flaky_rename(storage, source, target):
        if source.endswith(".parquet") and next(attempts):
            raise OSError("lost the connection")
        original_rename(storage, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(Storage, "rename", flaky_rename)
        yield


def test_batch_interrupted_during_file_moves_recovers_without_duplicates(
    spark, lake, monkeypatch
):
    df = make_df(spark, [click(str(day), at(days=day)) for day in range(3)])
    with only_one_file_moves(monkeypatch), pytest.raises(OSError):
        lake.silver.append_batch(df, MicroBatch("stream", 0))
    reopened_silver = reopen_lake(lake).silver
    assert reopened_silver.read().count() == 3
    reopened_silver.append_batch(df, MicroBatch("stream", 0))
    assert column(reopened_silver.read(), "eventId") == ["0", "1", "2"]


def test_append_interrupted_during_file_moves_is_fully_visible_to_next_reader(
    spark, lake, monkeypatch, in_later_process
):
    lake.silver.append(make_df(spark, [click("old")]))
    with only_one_file_moves(monkeypatch):
        lake.silver.append(
            make_df(spark, [click(str(day), at(days=day)) for day in range(3)])
        )
    assert column(in_later_process(lake).silver.read(), "eventId") == [
        "0",
        "1",
        "2",
        "old",
    ]


def test_batch_write_after_file_sink_does_not_lose_or_duplicate_batches(spark, lake):
    def stream_message(offset):
        append_messages(lake.log, [message(offset, make_payload(str(offset)))])
        start_layers(lake.log, reopen_lake(lake), AVAILABLE_NOW).wait()

    stream_message(0)
    drop_last_commits(lake)
    for path in data_files(lake.root) - data_files(lake.log.path):
        shutil.copy(path, path.with_name("part-of-a-failed-batch.parquet"))
    assert (
        lake.silver.read().count()
        == spark.read.parquet(lake.path("bronze")).count()
        == 1
    )

    lake.silver.append(make_df(spark, [click("bulk")]))
    lake.bronze.append(make_df(spark, [("t", 0, 9, NOON, None, "{}")], BRONZE_SCHEMA))
    (local_path(lake.path("bronze")) / "_spark_metadata").mkdir()
    stream_message(1)
    assert column(lake.silver.read(), "eventId") == ["0", "1", "bulk"]
    parquet_df = spark.read.parquet(lake.path("bronze"))
    assert (parquet_df.schema, column(parquet_df, "offset")) == (
        BRONZE_SCHEMA,
        [0, 1, 9],
    )


def test_batch_write_is_rejected_while_stream_is_running(spark, lake):
    with start_layers(lake.log, lake), pytest.raises(
        ConcurrentWrite, match="stop the stream"
    ):
        lake.silver.append(make_df(spark, [click()]))


def test_interrupted_folder_swap_completes_on_reopen(spark, lake, monkeypatch):
    bronze = lake.bronze
    original_move = Storage.move_folder

    def fail_between_moves(storage, source, target):
        if target == bronze.path:
            raise OSError("lost the connection")
        original_move(storage, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Storage, "move_folder", fail_between_moves)
        bronze.publish(make_df(spark, [("t", 0, 1, NOON, None, "{}")], BRONZE_SCHEMA))
    assert reopen_lake(lake).bronze.read().count() == 1


def test_merge_on_read_table_writes_deltas_until_compaction_threshold(spark, lake):
    table = lake.folded_table("totals", GOLD_SCHEMA, add_up_gold)
    first_version = table.upsert(make_gold_df(spark, *range(200)), "first")
    for label in ("second", "second"):
        table.upsert(make_gold_df(spark, 0, 500), label)
    assert not table.fold_if_due()
    assert Counter(column(table.read(), "clickCount")) == {1: 200, 2: 1}
    table.upsert(make_gold_df(spark, *range(200)), "third")
    assert table.fold_if_due() and not table.fold_if_due()
    assert Counter(column(table.read(), "clickCount")) == {1: 1, 2: 199, 3: 1}
    assert set(column(table.read_version(first_version), "clickCount")) == {1}


def test_failed_batch_write_can_be_retried(spark, lake):
    df = make_df(spark, [click()])
    with pytest.raises(Exception, match="out of order"):
        lake.silver.append_batch(with_task_failure(df, "adId"), MicroBatch("stream", 0))
    assert lake.silver.read().isEmpty()
    lake.silver.append_batch(df, MicroBatch("stream", 0))
    assert lake.silver.read().count() == 1


def test_partially_written_batch_is_cleaned_up_after_successful_replay(spark, lake):
    df = make_df(spark, [("t", 0, 1, NOON, None, "{}")], BRONZE_SCHEMA)
    with pytest.raises(Exception, match="out of order"):
        lake.bronze.append_batch(
            with_task_failure(df, "raw_json"), MicroBatch("stream", 0)
        )
    assert clean_up_lake(lake).isEmpty()
    lake.bronze.append_batch(df, MicroBatch("stream", 0))
    assert column(clean_up_lake(lake), "reason") == ["failed"]
    lake.bronze.append_batch(df, MicroBatch("stream", 0))
    assert lake.bronze.read().count() == 1


def test_partition_overwrite_drops_empty_partitions_and_preserves_data_on_failure(
    spark, lake
):
    silver = lake.silver
    silver.append(make_df(spark, [click(str(day), at(days=day)) for day in range(3)]))
    target_partitions = ["2026-03-20", "2026-03-21"]
    with pytest.raises(Exception, match="out of order"):
        silver.publish(
            with_task_failure(silver.read(), "adId"), partitions=target_partitions
        )
    assert column(silver.read(), "eventId") == ["0", "1", "2"]

    silver.publish(make_df(spark, [click("new")]), partitions=target_partitions)
    assert column(silver.read(), "eventId") == ["2", "new"]
    assert reopen_lake(lake).silver.partitions() == ["2026-03-20", "2026-03-22"]
    assert spark.sql(f"SHOW PARTITIONS {silver.name}").count() == 2


@pytest.mark.parametrize("later_versions", [0, 1])
def test_append_writes_to_existing_rewritten_dropped_and_new_partitions(
    spark, lake, later_versions
):
    silver = lake.silver
    reader = reopen_lake(lake).silver
    silver.append(make_df(spark, [click("old", at(days=day)) for day in range(3)]))
    silver.publish(
        make_df(spark, [click("rewritten")]), partitions=["2026-03-20", "2026-03-21"]
    )
    for _ in range(later_versions):
        silver.drop_partitions([])
    assert reader.read().count() == 2
    silver.append(make_df(spark, [click(str(day), at(days=day)) for day in range(4)]))
    silver.history.clean_up(CURRENT_ONLY)
    for table in (silver, reader, reopen_lake(lake).silver):
        assert column(table.read(), "eventId") == [
            "0",
            "1",
            "2",
            "3",
            "old",
            "rewritten",
        ]


def test_appends_are_visible_to_spark_sql(spark, lake):
    for expected_count in (1, 2):
        lake.silver.append(make_df(spark, [click()]))
        assert (
            spark.sql(f"SELECT * FROM {lake.namespace}.silver").count()
            == expected_count
        )


def test_partitioning_supports_dates_beyond_year_9999(spark, lake):
    future_date = lit("+12345-01-02").cast("date")
    df = make_df(spark, [click()]).withColumns(
        {"clickDate": future_date, "clickTS": future_date.cast("timestamp")}
    )
    lake.silver.append(df)
    dates = lake.silver.layout.partitions_of(df)
    assert lake.silver.read().filter(lake.silver.layout.within(dates)).count() == 1
    lake.silver.drop_partitions(dates)
    assert lake.silver.partitions() == []
    for label in ("first", "second"):
        lake.dated_gold.merge(with_window_date(to_gold(df)), add_up_gold, label, dates)
    assert column(lake.dated_gold.read(), "clickCount") == [2]


def test_added_column_requires_no_rewrite_and_persists_across_catalogs(spark, lake):
    lake.silver.append(make_df(spark, [click("old")]))
    files_before = data_files(lake.path("silver"))
    for _ in range(2):
        lake.silver.add_text_column("placement")
    lake.silver.append(
        make_df(spark, [click("new")]).withColumn("placement", lit("top"))
    )
    assert files_before < data_files(lake.path("silver"))
    for reopened_lake in (reopen_lake(lake), Lake(spark, lake.root, lake.namespace)):
        rows = reopened_lake.silver.read().select("eventId", "placement").collect()
        assert dict(rows) == {"old": None, "new": "top"}


def test_folder_is_intact_after_failed_overwrite_and_appendable_after_successful_one(
    spark, lake
):
    bronze = lake.bronze
    df = make_df(spark, [("t", 0, 1, NOON, None, "{}")], BRONZE_SCHEMA)
    bronze.append(df)
    with pytest.raises(Exception, match="out of order"):
        bronze.publish(with_task_failure(bronze.read(), "raw_json"))
    assert column(bronze.read(), "raw_json") == ["{}"]
    bronze.publish(bronze.read().withColumn("raw_json", lit("[]")))
    bronze.append(df)
    assert column(reopen_lake(lake).bronze.read(), "raw_json") == ["[]", "{}"]


def test_failed_publish_preserves_previous_version(spark, lake):
    assert lake.gold.read().isEmpty()
    lake.gold.publish(make_gold_df(spark, 0, 1))
    with pytest.raises(Exception, match="out of order"):
        lake.gold.publish(with_task_failure(make_gold_df(spark, 2), "campaignId"))
    assert lake.gold.read().count() == reopen_lake(lake).gold.read().count() == 2
    lake.gold.publish(make_gold_df(spark))
    assert spark.table(lake.gold.name).isEmpty()


def test_publish_overwrites_specified_partitions_or_all_by_default(spark, lake):
    gold = lake.dated_gold
    first_version = gold.publish(make_gold_df(spark, 0, 1, 2))
    gold.publish(make_gold_df(spark, 0, 0), partitions=["2026-03-20", "2026-03-21"])
    assert column(reopen_lake(lake).dated_gold.read(), "clickCount") == [1, 2]
    gold.publish(make_gold_df(spark, 5))
    assert column(spark.table(gold.name), "windowStart") == [at(days=5)]
    assert column(gold.read_version(first_version), "clickCount") == [1, 1, 1]


def test_reader_sees_writes_from_another_run(spark, lake):
    reader = reopen_lake(lake)
    assert reader.gold.read().isEmpty() and reader.silver.read().isEmpty()
    lake.gold.publish(make_gold_df(spark, 0))
    lake.silver.append(make_df(spark, [click()]))
    assert reader.gold.read().count() == reader.silver.read().count() == 1


def test_cleanup_removes_only_data_unreferenced_by_retained_versions(spark, lake):
    gold = lake.dated_gold
    first_version = gold.publish(make_gold_df(spark, 0, 1), "first")
    with pytest.raises(Exception, match="out of order"):
        gold.publish(with_task_failure(make_gold_df(spark, 0), "campaignId"))
    gold.merge(make_gold_df(spark, 0), add_up_gold, "second", ["2026-03-20"])
    pending_version = gold.history.begin("running")

    assert column(clean_up_lake(lake, RetentionPolicy(versions=1)), "reason") == [
        "failed"
    ]
    assert gold.read_version(first_version).count() == 2

    (stale_entry,) = clean_up_lake(lake, CURRENT_ONLY).collect()
    assert (
        stale_entry.folder
        == "dated_gold/version=0000000001_first/windowDate=2026-03-20"
    )
    assert (
        stale_entry.removed
        and not (local_path(lake.root) / stale_entry.folder).exists()
    )
    assert local_path(pending_version.folder).exists()
    with pytest.raises(LookupError):
        gold.read_version(first_version)
    gold.merge(make_gold_df(spark, 0, 1), add_up_gold, "first", gold.partitions())
    assert column(reopen_lake(lake).dated_gold.read(), "clickCount") == [1, 2]


def test_streaming_cleanup_removes_empty_version_folders(spark, lake):
    gold = lake.dated_gold
    for label in "abc":
        gold.merge(make_gold_df(spark, 0), add_up_gold, label, ["2026-03-20"])
    gold.history.clean_up(CURRENT_ONLY, keep_labels=False)
    assert [version.label for version in gold.history.versions()] == ["c"]
    assert column(gold.read(), "clickCount") == [3]


def test_cleanup_works_on_reopened_lake(spark, lake):
    for day in range(2):
        lake.gold.publish(make_gold_df(spark, day))
    (old_file,) = data_files(lake.gold.history.versions()[0].folder)
    size = old_file.stat().st_size
    (stale_entry,) = clean_up_lake(reopen_lake(lake), CURRENT_ONLY).collect()
    assert stale_entry[2:] == ("superseded", 1, size, True) and not old_file.exists()


def test_cleanup_raises_on_stale_folders_from_another_process(
    spark, lake, in_later_process
):
    for day in range(2):
        lake.gold.publish(make_gold_df(spark, day))
    files_before = data_files(lake.root)
    reopened_lake = in_later_process(lake)
    with pytest.raises(DeletionIncomplete) as exc_info:
        clean_up_lake(reopened_lake, CURRENT_ONLY)
    (stale_entry,) = find_stale_folders(reopened_lake, CURRENT_ONLY).collect()
    assert exc_info.value.folders == [lake.path(stale_entry.folder)]
    assert data_files(lake.root) == files_before


def test_storage_refuses_to_remove_folders_it_did_not_create(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        storage.create_folder(str(tmp_path))
    with pytest.raises(PermissionError):
        storage.remove(str(tmp_path))
    assert tmp_path.exists()


def test_two_lakes_cannot_share_a_namespace(spark, lake, tmp_path):
    with pytest.raises(ValueError, match="does not belong"):
        Lake(spark, str(tmp_path), lake.namespace)


def test_lake_path_supports_special_characters(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "o'clock lake"), "awkward_lake")
    lake.silver.append_batch(make_df(spark, [click()]), MicroBatch("stream", 0))
    for label in "ab":
        totals = with_window_date(to_gold(lake.silver.read()))
        lake.dated_gold.merge(totals, add_up_gold, label, ["2026-03-20"])
    assert column(lake.dated_gold.read(), "clickCount") == [2]


def test_checkpoint_root_contains_scratch_folders_and_is_required_on_cluster(spark):
    assert local_path(create_scratch_folder(spark)).parent == local_path(
        get_checkpoint_root(spark)
    )
    assert get_checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir")
    mock_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=mock_sc))
