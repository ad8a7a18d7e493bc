"""Test that stream results are independent of batching, arrival order, restarts and replays."""

import random
from decimal import Decimal
from threading import Event
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clickstrata import AVAILABLE_NOW, FileLog, rebuild_gold, start_layers
from clickstrata.sources.datasets import read_table
from clickstrata.sources.history import VersionHistory
from clickstrata.sources.tables import Table
from clickstrata.streaming import budgets, layers, monitoring, screening, totals, users
from clickstrata.streaming.group import StreamGroup
from tests.helpers import (
    assert_same_rows,
    at,
    column,
    data_files,
    append_messages,
    make_df,
    drop_last_commits,
    message,
    make_payload,
    reopen_lake,
    run_reference_sql,
)
from tests.odd_tables import SCHEMAS, generate_edge_case_tables


def start_through_bronze(log, lake, trigger):
    catch_up(layers.start_bronze, lake)
    return layers.start_traced_silver(lake, trigger)


def read_silver_folder(lake):
    return lake.spark.read.parquet(lake.path("silver_folder"))


# Map each reference SQL name to the stream's start function and output accessor.
ORDER_INDEPENDENT_STREAMS = {
    "bronze_job": (layers.start_bronze, lambda lake: lake.bronze),
    "silver_job": (layers.start_silver, lambda lake: lake.silver),
    "silver_folder_job": (layers.start_silver_folder, read_silver_folder),
    "stream_bronze_to_silver": (start_through_bronze, layers.traced_silver),
    "silver_quarantine": (screening.start_silver_with_quarantine, screening.quarantine),
    "stream_silver_dedup": (screening.start_first_arrivals, screening.first_arrivals),
    "stream_repeat_click_flags": (screening.start_repeat_flags, screening.repeat_flags),
    "stream_gold_upsert": (totals.start_live_gold, lambda lake: lake.dated_gold),
    "stream_sliding_totals": (totals.start_sliding_totals, totals.sliding_totals),
    "stream_user_sessions": (users.start_sessions, users.live_sessions),
    "stream_user_profiles": (users.start_profiles, users.live_profiles),
    "stream_log_health": (monitoring.start_log_health, monitoring.log_health),
}
ORDER_DEPENDENT_STREAMS = {
    "stream_gold_closed_windows": (totals.start_closed_windows, totals.closed_windows),
}


def catch_up(start_stream, lake):
    stream = start_stream(lake.log, lake, trigger=AVAILABLE_NOW)
    (stream if isinstance(stream, StreamGroup) else StreamGroup(lambda: stream)).wait()


def check_in_batches(lake, messages, start_stream, get_output, name, data_dir):
    batch_size = len(messages) // 3 + 1
    for batch_start in range(0, len(messages), batch_size):
        drop_last_commits(lake)
        append_messages(lake.log, messages[batch_start : batch_start + batch_size])
        lake = reopen_lake(lake)
        catch_up(start_stream, lake)
    catch_up(start_stream, lake)
    output = get_output(lake)
    columns, expected = run_reference_sql(name, data_dir)
    assert_same_rows(
        (output.read() if hasattr(output, "read") else output)[columns], expected
    )
    return lake


def count_parquet_rows(files):
    return sum(pq.read_metadata(path).num_rows for path in files)


def make_shuffled_messages():
    messages = generate_edge_case_tables()["click_log"]
    random.Random(1).shuffle(messages)
    return messages


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_STREAMS)
def test_shuffled_batches_match_reference_after_crashes(lake, odd_dir, name):
    lake = check_in_batches(
        lake, make_shuffled_messages(), *ORDER_INDEPENDENT_STREAMS[name], name, odd_dir
    )
    if name == "silver_quarantine":
        assert_same_rows(
            lake.silver.read(), run_reference_sql("silver_job", odd_dir)[1]
        )


@pytest.mark.parametrize("name", ORDER_DEPENDENT_STREAMS)
def test_ordered_batches_match_reference_after_crashes(lake, odd_dir, name):
    messages = sorted(
        make_shuffled_messages(),
        key=lambda m: (m["timestamp"], m["partition"], m["offset"]),
    )
    check_in_batches(lake, messages, *ORDER_DEPENDENT_STREAMS[name], name, odd_dir)


def test_budget_alerts_over_shuffled_batches_with_crashes(spark, lake, odd_dir):
    def start_stream(log, lake, trigger):
        campaigns_df = read_table(spark, odd_dir, "campaigns")
        return budgets.start_budget_alerts(log, lake, campaigns_df, trigger)

    name = "stream_budget_alerts"
    check_in_batches(
        lake,
        make_shuffled_messages(),
        start_stream,
        budgets.budget_alerts,
        name,
        odd_dir,
    )


def test_budget_alert_is_inserted_updated_and_deleted(spark, lake):
    campaigns_df = make_df(
        spark, [("c", None, None, None, None, Decimal(10))], SCHEMAS["campaigns"]
    )
    levels = []
    for offset, revenue in enumerate([8.0, 2.0, -2.000001]):
        append_messages(lake.log, [message(offset, make_payload(revenue=revenue))])
        budgets.start_budget_alerts(
            lake.log, lake, campaigns_df, AVAILABLE_NOW
        ).awaitTermination()
        levels.append(column(budgets.budget_alerts(lake).read(), "level"))
    assert levels == [["near"], ["over"], []]


def test_late_click_merges_sessions_across_midnight_without_rewriting_rows(lake):
    midnight = 12 * 3600
    event_times = [at(days=-5), at(midnight - 1800), at(midnight + 1800)]
    append_messages(
        lake.log,
        [
            message(offset, make_payload(when=ts))
            for offset, ts in enumerate(event_times)
        ],
    )
    catch_up(users.start_sessions, lake)
    files_before = data_files(lake.path("sessions"))
    append_messages(lake.log, [message(3, make_payload(when=at(midnight)))])
    catch_up(users.start_sessions, lake)
    assert_same_rows(
        users.live_sessions(lake).read(),
        [
            ("u", event_times[0], event_times[0], 1),
            ("u", event_times[1], event_times[2], 3),
        ],
    )
    assert count_parquet_rows(data_files(lake.path("sessions")) - files_before) == 1


def test_late_click_extends_start_of_multi_day_session(lake):
    offset_batches = [range(1, 40), range(41, 200), [40], [0]]
    for offsets in offset_batches:
        append_messages(
            lake.log, [message(n, make_payload(when=at(1800 * n))) for n in offsets]
        )
        catch_up(users.start_sessions, lake)
    sessions_df = users.live_sessions(lake).read()
    assert_same_rows(sessions_df, [("u", at(0), at(1800 * 199), 200)])


def test_far_future_event_is_quarantined_without_closing_windows(lake):
    def ingest_click(offset, event_time, log_time):
        append_messages(
            lake.log, [message(offset, make_payload(str(offset), event_time), log_time)]
        )
        catch_up(totals.start_closed_windows, lake)
        return column(totals.closed_windows(lake).read(), "clickCount")

    assert ingest_click(0, at(0), log_time=at(300)) == []
    assert ingest_click(1, at(days=3650), log_time=at(300)) == []
    assert ingest_click(2, at(299), log_time=at(599)) == []
    assert ingest_click(3, at(900), log_time=at(600)) == [2]
    assert ingest_click(4, at(10), log_time=at(10)) == [2]
    assert column(totals.untimely_clicks(lake).read(), "eventId") == ["1", "4"]


def test_windows_do_not_close_early_on_out_of_order_backlog(spark, lake, odd_dir):
    for batch_index in range(3):
        append_messages(lake.log, make_shuffled_messages()[batch_index::3])
    rate_limited_log = FileLog(spark, lake.log.path, max_batch_bytes=1)
    query = totals.start_closed_windows(rate_limited_log, lake, AVAILABLE_NOW)
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    _, expected = run_reference_sql("stream_gold_closed_windows", odd_dir)
    assert_same_rows(totals.closed_windows(lake).read(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "stream_user_profiles",
        "stream_user_sessions",
        "stream_silver_dedup",
        "stream_repeat_click_flags",
    ],
)
def test_incremental_batch_reads_no_existing_rows_and_has_bounded_writes(
    lake, data_root, name
):
    (start_stream, get_output), data_dir = (
        ORDER_INDEPENDENT_STREAMS[name],
        f"{data_root}/sf0.001",
    )
    messages = (
        pq.read_table(f"{data_dir}/click_log.parquet").sort_by("timestamp").to_pylist()
    )
    last_batch_size = len(messages) // 100
    append_messages(lake.log, messages[:-last_batch_size])
    catch_up(start_stream, lake)
    append_messages(lake.log, messages[-last_batch_size:])
    files_before = data_files(lake.root)

    # The stored files are deliberately corrupted for the second batch, so that any read fails.
    original_contents = {
        path: path.read_bytes() for path in files_before - data_files(lake.log.path)
    }
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    catch_up(start_stream, lake)
    for path, content in original_contents.items():
        path.write_bytes(content)

    assert count_parquet_rows(data_files(lake.root) - files_before) <= last_batch_size
    columns, expected = run_reference_sql(name, data_dir)
    assert_same_rows(get_output(lake).read()[columns], expected)


def test_dedup_writes_output_in_single_job_without_caching(lake, written_plans):
    append_messages(
        lake.log,
        [
            message(offset, make_payload(event_id))
            for offset, event_id in enumerate("aab")
        ],
    )
    query = screening.start_first_arrivals(lake.log, lake, AVAILABLE_NOW)
    query.awaitTermination()
    (plan,) = written_plans
    assert "InMemory" not in plan
    assert (
        len(lake.spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) == 1
    )
    assert column(screening.first_arrivals(lake).read(), "eventId") == ["a", "b"]


@pytest.mark.parametrize(
    "step", [(Table, "publish"), (VersionHistory, "clean_up"), (Table, "_move_in")]
)
def test_earlier_arrival_replaces_existing_record_after_crash(lake, monkeypatch, step):
    # These invalid payloads are synthetic test data.
    invalid_messages = [
        message(n, payload)
        for n, payload in enumerate([None, "{", make_payload(None)], 10)
    ]
    later_messages = [
        message(n, make_payload(e, userId="later"))
        for n, e in enumerate(["a", "", "b"], 5)
    ]
    for messages in (invalid_messages, later_messages):
        append_messages(lake.log, messages)
        catch_up(screening.start_first_arrivals, lake)
    earlier_payloads = [
        make_payload("a", at(days=-1)),
        make_payload("", userId=None),
        make_payload("c"),
        make_payload("c"),
    ]
    append_messages(
        lake.log,
        [
            message(*offset_and_payload)
            for offset_and_payload in enumerate(earlier_payloads)
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(*step, Mock(side_effect=OSError))
        catch_up(screening.start_first_arrivals, lake)
    lake = reopen_lake(lake)
    append_messages(lake.log, [message(20, make_payload("c", userId="later"))])
    catch_up(screening.start_first_arrivals, lake)
    assert_same_rows(
        screening.first_arrivals(lake).read()["eventId", "userId", "clickTS"],
        [
            ("a", "u", at(days=-1)),
            ("", None, at()),
            ("b", "later", at()),
            ("c", "u", at()),
        ],
    )


def test_bronze_and_silver_update_continuously_and_gold_only_on_rebuild(lake):
    with start_layers(lake.log, lake, "100 milliseconds") as streams:
        for offset in range(2):
            rebuild_gold(lake)
            append_messages(lake.log, [message(offset, make_payload())])
            for query in streams.queries:
                query.processAllAvailable()
    assert [query.name.split(".")[1] for query in streams.queries] == [
        "bronze",
        "silver",
    ]
    assert not any(query.isActive for query in streams.queries)
    assert lake.bronze.read().count() == lake.silver.read().count() == 2
    assert column(lake.gold.read(), "clickCount") == [1]


def test_lag_counts_uncommitted_messages_per_stream(lake):
    append_messages(lake.log, [message(0, make_payload(), at(0))])
    catch_up(start_layers, lake)
    append_messages(
        lake.log,
        [message(1, "{", at(10)), message(0, make_payload(), at(70.5), partition=1)],
    )
    catch_up(layers.start_bronze, lake)
    assert_same_rows(
        monitoring.stream_lag(lake.log, lake, ["bronze", "silver", "sessions"]),
        [
            ("bronze", 0, 0, None, None, 0.0),
            ("silver", 2, 2, at(10), at(70.5), 70.5),
            ("sessions", 3, 2, at(0), at(70.5), 70.5),
        ],
    )
    drop_last_commits(lake)
    assert column(monitoring.stream_lag(lake.log, lake), "messagesBehind") == [2, 3]


def test_lag_reports_seconds_behind_for_single_unread_message(lake):
    append_messages(lake.log, [message(0, make_payload(), at(0))])
    catch_up(layers.start_bronze, lake)
    append_messages(lake.log, [message(1, make_payload(), at(days=3))])
    assert column(
        monitoring.stream_lag(lake.log, lake, ["bronze"]), "secondsBehind"
    ) == [259_200]


def test_startup_failure_stops_already_started_streams():
    started_query = Mock()
    with pytest.raises(ConnectionError):
        StreamGroup(lambda: started_query, Mock(side_effect=ConnectionError))
    started_query.stop.assert_called_once()


def test_remaining_streams_stop_when_one_fails_to_stop():
    failing_query = Mock(**{"stop.side_effect": TimeoutError})
    other_query = Mock()
    StreamGroup(lambda: failing_query, lambda: other_query).stop()
    other_query.stop.assert_called_once()


def test_wait_propagates_stream_failure_and_stops_remaining_streams():
    healthy_query = Mock(**{"awaitTermination.return_value": False})
    failing_query = Mock(**{"awaitTermination.side_effect": [False, OSError]})
    with pytest.raises(OSError):
        StreamGroup(lambda: healthy_query, lambda: failing_query).wait()
    healthy_query.stop.assert_called_once()


def test_wait_returns_when_stop_is_requested():
    stop_event = Event()
    running_query = Mock(
        **{"awaitTermination.side_effect": lambda timeout: stop_event.set()}
    )
    StreamGroup(lambda: running_query).wait(until=stop_event)
    running_query.stop.assert_called_once()
