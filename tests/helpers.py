"""Test data builders and assertion helpers. All click data is synthetic."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickstrata import Lake
from clickstrata.definitions import load_definition
from clickstrata.schemas import LOG_SCHEMA, SILVER_SCHEMA

NOON = datetime(2026, 3, 20, 12)


def at(seconds=0.0, days=0):
    """Return a timestamp offset from `NOON`."""
    return NOON + timedelta(days=days, seconds=seconds)


def click(event="e", when=NOON, revenue=1.0, **fields):
    """Build a silver click row."""
    return {
        "eventId": event,
        "userId": "u",
        "adId": "a",
        "campaignId": "c",
        "country": "CA",
        "device": "mobile",
        "eventTime": f"{when.isoformat()}Z",
        "cost": json.dumps(revenue),
        "clickTS": when,
        "clickDate": when.date(),
        "revenue": revenue,
        **fields,
    }


def make_payload(*args, **fields):
    """Build a click's JSON payload; takes the same arguments as `click`."""
    row = click(*args, **fields)
    return json.dumps(
        {key: row[key] for key in row if key not in SILVER_SCHEMA.names[-3:]}
    )


def message(offset, payload, timestamp=NOON, partition=0):
    """Build a log message row."""
    value = payload.encode() if isinstance(payload, str) else payload
    return {
        "value": value,
        "topic": "ad-clicks",
        "partition": partition,
        "offset": offset,
        "timestamp": timestamp,
        "timestampType": 0,
    }


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples using a Spark schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema=SILVER_SCHEMA):
    """Build a DataFrame from `rows`."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def append_messages(log, messages):
    """Append `messages` to a file-based log as one Parquet file."""
    log_dir = Path(log.path.removeprefix("file:"))
    pq.write_table(
        make_arrow_table(messages, LOG_SCHEMA), log_dir / f"{uuid4().hex}.parquet"
    )


def local_path(location):
    """Convert a lake location to a local path."""
    return Path(location.removeprefix("file:"))


def data_files(location):
    """Return all Parquet files under a lake location, including hidden ones."""
    return set(local_path(location).rglob("*.parquet"))


def reopen_lake(lake):
    """Reopen the lake with no in-memory table state or catalog entries."""
    return Lake(lake.spark, lake.root, f"lake_{uuid4().hex}")


def drop_last_commits(lake):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in local_path(lake.root).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def column(df, name):
    """Collect the values of one column as a sorted list."""
    return sorted(row[name] for row in df.select(name).collect())


def run_reference_sql(name, data_dir):
    """Run the reference query `name` on `data_dir` in DuckDB and return its columns and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(load_definition(name))
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that two row collections match, ignoring order and floating-point rounding."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )
    assert len(actual) == len(expected)


def assert_matches_reference_sql(df, name, data_dir):
    """Assert that `df` has the same columns and rows as the reference query `name`."""
    columns, expected = run_reference_sql(name, data_dir)
    assert df.columns == columns
    assert_same_rows(df, expected)


def _sort_key(row):
    doubles = [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)], doubles


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
