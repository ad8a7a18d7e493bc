"""Tests for lake batch jobs: written output, untouched data and idempotent reruns."""

import shutil
from collections import Counter
from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from clickstrata import AVAILABLE_NOW, ingest, rebuild_gold, start_layers
from clickstrata.operators.layers import to_bronze, to_gold, to_silver, with_window_date
from clickstrata.plans import browse, exports, upkeep
from clickstrata.plans.daily_loads import merge_daily_loads, merged_gold, seed_gold
from clickstrata.plans.erasure import erase_users
from clickstrata.plans.expiry import expire_silver
from clickstrata.plans.gold import backfill_gold, rebuild_gold_folder
from clickstrata.plans.intake import ingest_new_events
from clickstrata.plans.repairs import repair_quarantine
from clickstrata.plans.restatements import restate_gold
from clickstrata.plans.retired import get_known_event_ids, retire_events
from clickstrata.plans.silver import apply_corrections, replay_bronze
from clickstrata.plans.upkeep import compact, silver_compaction
from clickstrata.schemas import BRONZE_SCHEMA, CLICK_FIELDS, GOLD_SCHEMA, LOG_SCHEMA
from clickstrata.sources.history import DeletionIncomplete
from clickstrata.sources.lake import SILVER_LAYOUT
from clickstrata.sources.layout import Layout
from clickstrata.sources.scratch import materialize
from clickstrata.sources.stores import ConcurrentWrite
from clickstrata.sources.tables import Table
from clickstrata.streaming.layers import start_traced_silver, traced_silver
from clickstrata.streaming.screening import start_silver_with_quarantine
from tests.helpers import (
    NOON,
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    click,
    column,
    data_files,
    append_messages,
    make_df,
    local_path,
    message,
    make_payload,
    reopen_lake,
    run_reference_sql,
)
from tests.odd_tables import SCHEMAS


def make_requests_df(spark, *events):
    rows = [
        (request_id, at(request_id), make_payload(event))
        for request_id, event in enumerate(events)
    ]
    return make_df(spark, rows, SCHEMAS["click_requests"])


def make_daily_clicks_df(spark, days):
    return make_df(spark, [click(str(day), at(days=day)) for day in range(days)])


def silver_partition_files(lake, day):
    return {
        path
        for path in data_files(lake.path("silver"))
        if path.parent.name.endswith(day)
    }


def count_rows_read(spark, action):
    """Return the number of rows read from files by the Spark jobs that `action` triggers."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def test_ingest_preserves_existing_messages_without_scanning_them(spark, lake):
    requests_df = make_requests_df(spark, *"abcde")
    ingest(requests_df.filter("request_id < 3"), lake.log)
    # A deliberately corrupted file, which would fail any scan of the log.
    corrupt_file = local_path(lake.log.path) / "broken.parquet"
    corrupt_file.write_bytes(b"not Parquet")
    ingest(requests_df.filter("request_id >= 3"), lake.log)
    corrupt_file.unlink()
    assert_same_rows(
        lake.log.read()["partition", "offset"], [(0, offset) for offset in range(5)]
    )


def test_ingest_new_events_skips_duplicate_and_known_events(spark, lake):
    def ingest_events(*events):
        existing_df = to_silver(to_bronze(lake.log.read()))
        outcomes = ingest_new_events(
            make_requests_df(spark, *events), existing_df, lake.log
        )
        return [row.outcome for row in outcomes.orderBy("request_id").collect()]

    assert ingest_events("a", "a", None, None) == [
        "published",
        "repeat",
        "published",
        "published",
    ]
    assert ingest_events("a", "b") == ["known", "published"]
    assert lake.log.read().count() == 4
    assert column(to_silver(to_bronze(lake.log.read())), "eventId") == ["a", "b"]


def test_rebuild_gold_folder_overwrites_previous_output(
    spark, lake, tmp_path, in_later_process
):
    for days in (3, 1):
        gold = in_later_process(lake).plain_folder("gold_folder", Layout(GOLD_SCHEMA))
        SILVER_LAYOUT.writer(make_daily_clicks_df(spark, days)).save(
            f"{tmp_path}/silver{days}"
        )
        rebuild_gold_folder(f"{tmp_path}/silver{days}", gold)
    parquet_df = spark.read.parquet(lake.path("gold_folder"))
    assert (parquet_df.schema, parquet_df.count()) == (GOLD_SCHEMA, 1)
    (superseded,) = gold.history.leftovers()
    assert spark.read.parquet(superseded.folder).count() == 3


def test_backfill_writes_only_requested_dates_and_clears_dates_without_clicks(
    spark, lake
):
    gold = lake.dated_gold
    gold.publish(with_window_date(to_gold(make_daily_clicks_df(spark, 4))))
    files_before = data_files(lake.root)
    wrong_date_click = click(when=at(days=1), clickDate=date(2000, 1, 1))
    clicks = make_df(spark, [wrong_date_click, wrong_date_click, click()])
    for _ in range(2):
        backfill_gold(gold, clicks, date(2026, 3, 21), date(2026, 3, 22))
    counts = {row.windowDate.day: row.clickCount for row in gold.read().collect()}
    assert counts == {20: 1, 21: 2, 23: 1}
    new_files = data_files(lake.root) - files_before
    assert {path.parent.name for path in new_files} == {"windowDate=2026-03-21"}


def test_daily_loads_merge_once_in_any_order_and_version_days_without_valid_rows(
    spark, lake
):
    def load(*days):
        messages = [
            message(day, "junk" if day == 2 else make_payload(), at(days=day))
            for day in days
        ]
        return merge_daily_loads(
            to_bronze(make_df(spark, messages, LOG_SCHEMA)), reopen_lake(lake)
        )

    load(1)
    versions = load(0, 1, 2)
    assert [version.label for version in versions] == [
        "2026-03-20",
        "2026-03-21",
        "2026-03-22",
    ]
    counts = [
        column(merged_gold(lake).read_version(version), "clickCount")
        for version in versions
    ]
    assert counts == [[2], [1], [2]]


def test_daily_load_writes_only_changed_windows(spark, lake):
    seed_gold(make_daily_clicks_df(spark, 200), lake)
    files_before = data_files(lake.root)
    merge_daily_loads(
        to_bronze(make_df(spark, [message(0, make_payload())], LOG_SCHEMA)), lake
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in data_files(lake.root) - files_before
        )
        == 1
    )
    assert Counter(column(merged_gold(lake).read(), "clickCount")) == {1: 199, 2: 1}


def test_replay_does_not_restore_deleted_erased_or_expired_clicks(spark, lake):
    payloads = [
        make_payload("deleted"),
        make_payload("erased", userId="leaver"),
        make_payload("expired", at(days=-1)),
    ]
    lake.bronze.append(
        to_bronze(
            make_df(
                spark, [message(*entry) for entry in enumerate(payloads)], LOG_SCHEMA
            )
        )
    )
    assert replay_bronze(lake.bronze.read(), lake.silver).count() == 3
    deletion = make_df(
        spark, [(1, NOON, "delete", "deleted")], SCHEMAS["click_corrections"]
    )
    apply_corrections(deletion, lake.silver)
    bronze_snapshot = make_df(spark, lake.bronze.read().collect(), BRONZE_SCHEMA)
    erase_users(make_df(spark, [("leaver",)], "userId string"), lake)
    expire_silver(lake, NOON.date())
    assert replay_bronze(bronze_snapshot, reopen_lake(lake).silver).isEmpty()
    rebuild_gold(lake)
    assert column(lake.gold.read(), "clickCount") == [1]


def test_restatement_drops_empty_windows(spark, lake):
    lake.silver.append(make_daily_clicks_df(spark, 3))
    lake.dated_gold.publish(with_window_date(to_gold(lake.silver.read())))
    upsert = (1, NOON, "upsert", *map(click("0", at(days=1)).get, CLICK_FIELDS))
    report = restate_gold(make_df(spark, [upsert], SCHEMAS["click_corrections"]), lake)
    assert column(report, "clickChange") == [-1, 1]
    totals = lake.dated_gold.read()["windowStart", "clickCount"]
    assert_same_rows(totals, [(at(days=1), 2), (at(days=2), 1)])


def test_export_round_trips_with_one_token_per_advertiser_and_user(spark, data_root):
    _, expected = run_reference_sql("advertisers_clicks", f"{data_root}/sf0.001")
    rows = exports.advertiser_click_export(spark, f"{data_root}/sf0.001").collect()

    def group_by_user(clicks):
        groups = {}
        for advertiser, event, user, *rest in clicks:
            groups.setdefault(user is not None and (advertiser, user), []).append(
                repr((advertiser, event, *rest))
            )
        return sorted(map(sorted, groups.values()))

    assert group_by_user(rows) == group_by_user(expected)


def test_export_preserves_special_characters_and_overwrites_previous_export(
    spark, lake
):
    texts = [
        None,
        "",
        " a,b ",
        '"',
        '""',
        "\\",
        '\\"',
        "x\r\ny",
        "\r",
        "\n",
        "#é😀",
        "\x00",
        "null",
    ]
    clicks = make_df(
        spark,
        [
            click(when=at(1e-6), campaignId=c, device=t, cost=t)
            for c in "cd"
            for t in texts
        ],
    )
    campaigns = make_df(spark, [("c", "A/1"), ("d", "")], SCHEMAS["campaigns"])
    tokens = []
    # These are dummy secrets for the test.
    for secret in ("first", "second", "first"):
        exports.export_clicks(clicks, campaigns, reopen_lake(lake), secret)
        tokens.append(set(column(exports.read_export(lake), "userToken")))
    preserved_columns = ["campaignId", "device", "clickTS", "cost"]
    assert_same_rows(
        exports.read_export(lake)[preserved_columns], clicks[preserved_columns]
    )
    assert tokens[0] == tokens[2] and len(tokens[0] | tokens[1]) == 4
    assert len(list(local_path(lake.root).rglob("*.csv"))) == 2


def test_replay_is_idempotent(spark, lake):
    lake.silver.append(make_df(spark, [click("stored")]))
    bronze_events = [(0, "stored"), (1, "lost"), (1, "lost"), (2, "lost")]
    rows = [
        ("t", 0, offset, NOON, None, make_payload(event))
        for offset, event in bronze_events
    ]
    bronze = make_df(spark, rows, BRONZE_SCHEMA)
    inserted_df = replay_bronze(bronze, lake.silver)
    assert replay_bronze(bronze, lake.silver).isEmpty()
    assert column(inserted_df, "eventId") == ["lost", "lost"]
    assert column(lake.silver.read(), "eventId") == ["lost", "lost", "stored"]


def test_replay_does_not_copy_clicks_already_in_silver(spark, lake, monkeypatch):
    bronze = to_bronze(
        make_df(spark, [message(n, make_payload(str(n))) for n in range(5)], LOG_SCHEMA)
    )
    lake.silver.append(to_silver(bronze))
    rows_written_by_column = Counter()
    original_writer = Layout.writer

    def counting_writer(layout, df, rebalance):
        rows_written_by_column.update(dict.fromkeys(df.columns, df.count()))
        return original_writer(layout, df, rebalance)

    monkeypatch.setattr(Layout, "writer", counting_writer)
    assert replay_bronze(bronze, lake.silver).isEmpty()
    assert +rows_written_by_column == {"eventId": 5}


def test_corrections_shuffle_only_candidate_clicks(
    spark, lake, settings, written_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lake.silver.append(make_df(spark, [click(str(n)) for n in range(3)]))
    deletion = make_df(spark, [(1, NOON, "delete", "1")], SCHEMAS["click_corrections"])
    apply_corrections(deletion, lake.silver)
    plan_above_scan, scan, _ = written_plans[-1].partition("FileScan")
    assert scan and "Exchange" not in plan_above_scan
    assert column(lake.silver.read(), "eventId") == ["0", "2"]


def test_replay_scans_incoming_ids_once(spark, lake, settings, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.collect()
        df.explain()
        return materialize(df)

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lake.silver.append(make_df(spark, [click("stored")] * 2))
    messages = [
        message(n, make_payload(event))
        for n, event in enumerate(["stored", None, "", "lost"])
    ]
    monkeypatch.setattr("clickstrata.plans.silver.materialize", explain_and_materialize)
    inserted_df = replay_bronze(
        to_bronze(make_df(spark, messages * 2, LOG_SCHEMA)), lake.silver
    )
    assert "ReusedExchange" in capsys.readouterr().out
    assert column(inserted_df, "eventId") == ["", "lost"]


def test_corrections_scan_silver_once_to_search_and_once_to_copy(
    spark, lake, written_plans
):
    unchanged = [click("kept", userId=None)] * 2
    lake.silver.append(
        make_df(spark, [click("")] * 2 + [click("twice")] * 2 + unchanged)
    )
    corrected = click("twice", at(days=1), adId=None)
    upsert = (1, NOON, "upsert", *map(corrected.get, CLICK_FIELDS))
    corrections = [upsert, upsert, (2, NOON, "delete", ""), (3, NOON, "delete", None)]
    changes = apply_corrections(
        make_df(spark, corrections, SCHEMAS["click_corrections"]), lake.silver
    )
    assert "".join(written_plans).count(f"{lake.silver.name}[") == 2
    assert column(changes, "sign") == [-1, -1, -1, -1, 1]
    assert_same_rows(lake.silver.read(), make_df(spark, [*unchanged, corrected]))


def test_corrections_scan_upserted_partition_once(spark, lake):
    clicks = [click(str(n)) for n in range(1000)]
    lake.silver.append(make_df(spark, clicks))
    clicks[0] = click("0", revenue=2.0)
    upsert = (1, NOON, "upsert", *map(clicks[0].get, CLICK_FIELDS))
    corrections = make_df(spark, [upsert], SCHEMAS["click_corrections"])
    assert (
        1000
        <= count_rows_read(spark, lambda: apply_corrections(corrections, lake.silver))
        < 1100
    )
    assert_same_rows(lake.silver.read(), make_df(spark, clicks))


def test_corrections_preserve_edge_case_clicks_on_filter_false_positives(
    spark, lake, monkeypatch
):
    # A one-word filter saturates quickly, after which it matches every click.
    monkeypatch.setattr("clickstrata.operators.joins._FILTER_WORDS", 1)
    unchanged = [
        click(e, at(days=day), userId=None)
        for e in (None, "", "k", "k")
        for day in range(3)
    ]
    lake.silver.append(
        make_df(spark, [*unchanged, click("mended"), click("7", at(days=1))])
    )
    untouched_files = silver_partition_files(lake, "2026-03-22")
    corrected = click("mended", revenue=2.0)
    corrections = [(n, NOON, "delete", str(n)) for n in range(500)]
    corrections.append((500, NOON, "upsert", *map(corrected.get, CLICK_FIELDS)))
    for rows, expected_signs in ((corrections, [-1, -1, 1]), ([], [])):
        changes = apply_corrections(
            make_df(spark, rows, SCHEMAS["click_corrections"]), lake.silver
        )
        assert column(changes, "sign") == expected_signs
        assert_same_rows(
            reopen_lake(lake).silver.read(), make_df(spark, [*unchanged, corrected])
        )
    assert silver_partition_files(lake, "2026-03-22") == untouched_files


def test_corrections_leave_silver_unchanged_on_failure_after_first_pass(
    spark, lake, monkeypatch
):
    lake.silver.append(make_daily_clicks_df(spark, 2))
    upsert = (1, NOON, "upsert", *map(click("1").get, CLICK_FIELDS))
    monkeypatch.setattr("clickstrata.plans.silver.retire_events", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        apply_corrections(
            make_df(spark, [upsert], SCHEMAS["click_corrections"]), lake.silver
        )
    assert_same_rows(reopen_lake(lake).silver.read(), make_daily_clicks_df(spark, 2))


def test_erasure_runs_one_full_scan_of_bronze(spark, lake, settings):
    settings({"spark.sql.parquet.columnarReaderBatchSize": "50"})
    edge_cases = [
        make_payload(userId="leaver"),
        make_payload(userId=""),
        make_payload(userId=None),
        None,
        "",
        "junk",
    ]
    payloads = [*edge_cases, *[make_payload()] * 44] * 40
    bronze = to_bronze(
        make_df(spark, [message(*entry) for entry in enumerate(payloads)], LOG_SCHEMA)
    )
    # The search reads one batch of rows per task, so the task count must not depend on core count.
    lake.bronze.append(bronze.coalesce(1))
    users_to_erase = make_df(
        spark, [("leaver",), ("leaver",), ("",), (None,)], "userId string"
    )
    reports = []
    assert (
        2000
        <= count_rows_read(
            spark, lambda: reports.append(erase_users(users_to_erase, lake))
        )
        < 2400
    )
    assert_same_rows(*reports, [("bronze", NOON.date(), 80, 1920)])
    assert_same_rows(
        spark.read.parquet(lake.bronze.path), bronze.filter("offset % 50 >= 2")
    )


def test_bronze_stays_readable_by_path_when_every_message_is_erased(spark, lake):
    lake.bronze.append(
        to_bronze(make_df(spark, [message(0, make_payload())] * 2, LOG_SCHEMA))
    )
    report = erase_users(make_df(spark, [("u",)], "userId string"), lake)
    assert_same_rows(report, [("bronze", NOON.date(), 2, 0)])
    parquet_df = spark.read.parquet(lake.bronze.path)
    assert (parquet_df.schema, parquet_df.count()) == (BRONZE_SCHEMA, 0)
    assert data_files(lake.root) == data_files(lake.bronze.path)


def test_erasure_retires_events_without_rescanning_silver(spark, lake, monkeypatch):
    def check_inputs_and_retire(clicks, silver):
        assert not set(clicks.inputFiles()) & set(silver.read().inputFiles())
        retire_events(clicks, silver)

    user_by_event = {"gone": "leaver", "blank": "", "nameless": None, "kept": "u"}
    lake.silver.append(
        make_df(spark, [click(e, userId=user) for e, user in user_by_event.items()] * 2)
    )
    monkeypatch.setattr(
        "clickstrata.plans.erasure.retire_events", check_inputs_and_retire
    )
    users_to_erase = make_df(
        spark, [("leaver",), ("leaver",), ("",), (None,)], "userId string"
    )
    assert_same_rows(erase_users(users_to_erase, lake), [("silver", NOON.date(), 4, 4)])
    assert column(lake.silver.read(), "eventId") == [
        "kept",
        "kept",
        "nameless",
        "nameless",
    ]
    assert column(get_known_event_ids(lake.silver), "eventId") == sorted(
        [*user_by_event] * 2
    )


def test_repair_quarantine_fixes_only_unambiguous_errors_and_is_idempotent(lake):
    # The malformed payloads are synthetic test data.
    payloads = [
        f"[{make_payload('wrapped')}]",
        make_payload("cased").replace("campaignId", "CampaignID"),
        make_payload("comma", cost="1,0"),
        make_payload("comma", cost="1,0"),
        make_payload("strays", cost="1,0", EVENTID="stray", CampaignID="stray"),
        make_payload("epoch", eventTime="1774008000000"),
        make_payload("resent", cost="1,00"),
        make_payload("resent"),
        make_payload("thousands", cost="1,000"),
        make_payload("dollars", cost="$1"),
        f"[{make_payload('one')}, {make_payload('two')}]",
    ]
    append_messages(lake.log, [message(*entry) for entry in enumerate(payloads)])
    start_silver_with_quarantine(lake.log, lake, AVAILABLE_NOW).awaitTermination()
    assert_same_rows(
        repair_quarantine(lake)["eventId", "campaignId", "clickTS", "revenue"],
        [
            (event, "c", NOON, 1.0)
            for event in ("wrapped", "cased", "comma", "strays", "epoch")
        ],
    )
    assert repair_quarantine(lake).isEmpty() and lake.silver.read().count() == 6


def test_corrections_move_and_delete_rows_without_rewriting_other_partitions(
    spark, lake
):
    lake.silver.append(make_daily_clicks_df(spark, 3))
    untouched_files = silver_partition_files(lake, "2026-03-22")
    changes = [("upsert", click("0", at(days=5))), ("delete", click("1"))]
    rows = [
        (n, NOON, op, *map(row.get, CLICK_FIELDS))
        for n, (op, row) in enumerate(changes)
    ]
    for _ in range(2):
        apply_corrections(
            make_df(spark, rows, SCHEMAS["click_corrections"]), lake.silver
        )
        assert column(lake.silver.read(), "eventId") == ["0", "2"]
    assert lake.silver.partitions() == ["2026-03-22", "2026-03-25"]
    assert silver_partition_files(lake, "2026-03-22") == untouched_files


def test_erasure_removes_user_from_all_layer_files_and_streams_resume(spark, lake):
    payloads = [
        make_payload(userId="leaver"),
        make_payload(userId="leaver", cost="?"),
        make_payload(),
        "junk",
    ]
    payloads.append(make_payload(when=at(days=1), userId="leaver"))
    append_messages(lake.log, [message(*entry) for entry in enumerate(payloads)])
    start_layers(lake.log, lake, AVAILABLE_NOW).wait()

    users_to_erase = make_df(spark, [("leaver",), (None,)], "userId string")
    today = date(2026, 3, 20)
    tomorrow = date(2026, 3, 21)
    assert_same_rows(
        erase_users(users_to_erase, reopen_lake(lake)),
        [("silver", today, 1, 1), ("silver", tomorrow, 1, 0), ("bronze", today, 3, 2)],
    )
    for path in data_files(lake.root) - data_files(lake.log.path):
        assert "leaver" not in str(pq.ParquetFile(path).read().to_pylist())

    lake = reopen_lake(lake)
    assert column(erase_users(users_to_erase, lake), "erasedRows") == [0, 0]
    append_messages(lake.log, [message(9, make_payload())])
    start_layers(lake.log, lake, AVAILABLE_NOW).wait()
    assert (lake.bronze.read().count(), lake.silver.read().count()) == (3, 2)


def test_erasure_in_later_process_fails_until_reported_folders_are_deleted(
    spark, lake, in_later_process
):
    append_messages(
        lake.log,
        [message(0, make_payload(userId="leaver")), message(1, make_payload())],
    )
    start_layers(lake.log, lake, AVAILABLE_NOW).wait()
    original_file_names = {
        path.name for path in data_files(lake.root) - data_files(lake.log.path)
    }
    start_traced_silver(lake, AVAILABLE_NOW).awaitTermination()

    users_to_erase = make_df(spark, [("leaver",)], "userId string")
    for _ in range(2):
        lake = in_later_process(lake)
        with pytest.raises(DeletionIncomplete) as exc_info:
            erase_users(users_to_erase, lake)
        assert {
            path.name
            for folder in exc_info.value.folders
            for path in data_files(folder)
        } == original_file_names
    assert column(spark.read.parquet(lake.path("bronze")), "offset") == [1]
    for folder in exc_info.value.folders:
        shutil.rmtree(local_path(folder))
    assert column(
        erase_users(users_to_erase, in_later_process(lake)), "erasedRows"
    ) == [0, 0]
    start_traced_silver(lake, AVAILABLE_NOW).awaitTermination()
    for clicks in (
        lake.silver.read(),
        to_silver(lake.bronze.read()),
        traced_silver(lake).read(),
    ):
        assert column(clicks, "userId") == ["u"]


def test_expiry_counts_clicks_exactly_once_despite_crash_and_late_data(
    spark, lake, monkeypatch
):
    def rebuild_gold_counts():
        rebuild_gold(lake)
        return [
            row.clickCount for row in lake.gold.read().orderBy("windowStart").collect()
        ]

    def simulate_crash(*args):
        raise OSError("lost the connection")

    lake.silver.append(make_daily_clicks_df(spark, 3))
    retained_files = silver_partition_files(lake, "2026-03-22")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "drop_partitions", simulate_crash)
        expire_silver(lake, date(2026, 3, 22))
    assert rebuild_gold_counts() == [1, 1, 1]

    for late_clicks in (1, 2):
        lake = reopen_lake(lake)
        lake.silver.append(make_daily_clicks_df(spark, 1))
        for _ in range(2):
            expire_silver(lake, date(2026, 3, 22))
        assert rebuild_gold_counts() == [1 + late_clicks, 1, 1]
    assert (
        lake.silver.partitions() == ["2026-03-22"]
        and silver_partition_files(lake, "2026-03-22") == retained_files
    )


def test_expiry_deletes_files_written_by_same_run(spark, lake):
    lake.silver.append(make_daily_clicks_df(spark, 3))
    expire_silver(lake, date(2026, 3, 22))
    assert data_files(lake.path("silver")) == silver_partition_files(lake, "2026-03-22")


def test_compaction_preserves_rows_and_skips_already_compact_partitions(spark, lake):
    lake.silver.append(make_daily_clicks_df(spark, 2))
    untouched_files = silver_partition_files(lake, "2026-03-21")
    for _ in range(2):
        lake.silver.append(make_df(spark, [click("copy")] * 50))
    file_counts = compact(lake.silver)
    assert_same_rows(
        file_counts, [(date(2026, 3, 20), 3, 1), (date(2026, 3, 21), 1, 1)]
    )
    assert silver_partition_files(lake, "2026-03-21") == untouched_files
    lake.silver.append(make_df(spark, [click("0")]))
    assert Counter(column(lake.silver.read(), "eventId")) == {
        "copy": 100,
        "0": 2,
        "1": 1,
    }


def test_compaction_does_not_scan_single_file_partitions(spark, lake):
    assert compact(lake.silver).isEmpty()
    lake.silver.append(make_daily_clicks_df(spark, 2))
    lake.silver.append(make_daily_clicks_df(spark, 1))
    # A deliberately corrupted file, which would fail any scan of its partition.
    (partition_file,) = silver_partition_files(lake, "2026-03-21")
    partition_file.write_bytes(bytes(partition_file.stat().st_size))
    assert_same_rows(
        compact(lake.silver), [(date(2026, 3, 20), 2, 1), (date(2026, 3, 21), 1, 1)]
    )


def test_compaction_fails_on_concurrent_append_without_data_loss(
    spark, lake, monkeypatch
):
    def append_then_repartition(*args, repartition=upkeep._deal):
        reopen_lake(lake).silver.append(make_df(spark, [click("meanwhile")]))
        return repartition(*args)

    for event in "ab":
        lake.silver.append(make_df(spark, [click(event)]))
    monkeypatch.setattr(upkeep, "_deal", append_then_repartition)
    with pytest.raises(ConcurrentWrite):
        compact(lake.silver)
    assert column(lake.silver.read(), "eventId") == ["a", "b", "meanwhile"]


def test_compaction_splits_large_partition_of_identical_rows(spark, lake):
    for _ in range(6):
        lake.silver.append(make_df(spark, [click()] * 50))
    (size,) = column(lake.silver.file_counts(), "bytes")
    assert column(compact(lake.silver, target_bytes=size // 3 + 1), "filesAfter") == [3]
    assert lake.silver.read().count() == 300
    assert column(compact(lake.silver, target_rows=100), "filesAfter") == [3]


def test_compaction_reports_unchanged_contents_in_fewer_files(spark, odd_dir):
    report = silver_compaction(spark, odd_dir)
    contents = report.drop("filesBefore", "filesAfter")
    assert_matches_reference_sql(contents, "partition_contents", odd_dir)
    assert set(column(report, "filesAfter")) == {1}
    assert sum(column(report, "filesBefore")) > report.count()


@pytest.mark.parametrize(
    "job", [browse.bronze_latest, browse.silver_latest, browse.gold_latest]
)
def test_latest_rows_match_reference_order(spark, odd_dir, job):
    _, expected = run_reference_sql(job.__name__, odd_dir)
    assert [row[:4] for row in job(spark, odd_dir).collect()] == [
        row[:4] for row in expected
    ]


def test_preview_returns_subset_of_rows_with_full_dataset_totals(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = browse.layer_preview(spark, data_dir).collect()
    for layer, query_name in [("silver", "stored_clicks"), ("gold", "gold_job")]:
        columns, reference_rows = run_reference_sql(query_name, data_dir)
        preview_rows = [
            tuple(row[c] for c in columns[:-1]) for row in rows if row.layer == layer
        ]
        assert len(preview_rows) == 20
        assert Counter(preview_rows) <= Counter(row[:-1] for row in reference_rows)
