"""End-to-end CLI tests, from click ingestion to table maintenance."""

from uuid import uuid4

import pytest

from clickstrata.cli import EXIT_DELETION_INCOMPLETE, main
from clickstrata.jobs import get_batch_jobs
from tests.helpers import (
    assert_matches_reference_sql,
    click,
    column,
    make_df,
    make_payload,
)


def test_cli_runs_pipeline_end_to_end(spark, tmp_path, odd_dir):
    def run_cli(*args):
        main(
            [*args, "--lake", f"{tmp_path}/lake", "--namespace", f"lake_{uuid4().hex}"]
        )

    def run_and_read(*args):
        output_path = f"{tmp_path}/{uuid4().hex}"
        run_cli(*args, "--output", output_path)
        return spark.read.parquet(output_path)

    bodies = [
        make_payload("first", revenue=0.4),
        make_payload("second", userId="u1"),
        make_payload(cost="?"),
        "x",
    ]
    (tmp_path / "posted.json").write_text("\n".join(bodies))
    run_cli("ingest", "--json-lines", f"{tmp_path}/posted.json")
    run_cli("stream", "--catch-up", "--streams", "bronze")
    assert column(run_and_read("lag"), "messagesBehind") == [0, 3]
    run_cli("stream", "--catch-up", "--quarantine")
    run_cli("aggregate")
    assert column(run_and_read("show", "gold"), "totalRevenue") == [1.4]
    run_cli("stream", "--catch-up", "--streams", "live_gold")
    assert column(run_and_read("show", "live_gold"), "totalRevenue") == [1.4]

    assert run_and_read("replay").isEmpty()
    assert column(
        run_and_read("erase", f"{odd_dir}/erasure_requests.parquet"), "erasedRows"
    ) == [1, 1]
    assert column(run_and_read("show", "silver"), "eventId") == ["first"]
    assert column(run_and_read("compact"), "filesAfter") == [1]
    run_cli("expire", "9999-01-01")
    run_cli("aggregate")
    assert column(run_and_read("show", "gold"), "totalRevenue") == [0.4]
    run_cli("correct", f"{odd_dir}/click_corrections.parquet")
    assert run_and_read("show", "silver", "--rows", "3").count() == 3
    assert run_and_read("leftovers").isEmpty()


def test_incomplete_erasure_exits_with_error_and_reports_partitions(
    lake, odd_dir, in_later_process, capsys
):
    lake.silver.append(make_df(lake.spark, [click(userId="u1")]))
    lake_args = ["--lake", lake.root, "--namespace", in_later_process(lake).namespace]
    with pytest.raises(SystemExit, match=str(EXIT_DELETION_INCOMPLETE)):
        main(["erase", f"{odd_dir}/erasure_requests.parquet", *lake_args])
    assert "clickDate=2026-03-20" in capsys.readouterr().err


def test_rejects_maintenance_on_iceberg_tables():
    with pytest.raises(SystemExit, match="with Iceberg"):
        main(["compact", "--lake", "anywhere", "--iceberg-namespace", "prod.clicks"])


def test_runs_job_on_data_directory(spark, tmp_path, odd_dir):
    main(["run", "event_id_conflicts", odd_dir, "--output", f"{tmp_path}/out"])
    assert_matches_reference_sql(
        spark.read.parquet(f"{tmp_path}/out"), "event_id_conflicts", odd_dir
    )


def test_lists_all_jobs_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_batch_jobs())
    assert all(description.endswith(".") for description in descriptions.values())


def test_unknown_job_exits_with_usage_error():
    with pytest.raises(SystemExit, match="2"):
        main(["run", "no_such_job", "folder"])
