"""Generate a small synthetic dataset of edge-case rows for the tests."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from clickstrata.schemas import (
    BRONZE_SCHEMA,
    CLICK_SCHEMA,
    CLICK_FIELDS,
    LOG_SCHEMA,
    SILVER_SCHEMA,
)
from tests.helpers import make_arrow_table, click, message, make_payload

SCHEMAS = {
    "silver_history": SILVER_SCHEMA,
    "click_log": LOG_SCHEMA,
    "bronze_archive": BRONZE_SCHEMA,
    "click_requests": "request_id long, received_at timestamp, body string",
    "campaigns": (
        "campaignId string, advertiserId string, time_zone string, "
        "start_date date, end_date date, daily_budget decimal(12,2)"
    ),
    "click_corrections": (
        "correction_id long, issued_at timestamp, change_type string, "
        + ", ".join(f"{name} string" for name in CLICK_SCHEMA.names)
    ),
    "erasure_requests": "erasure_id long, userId string, requested_at timestamp",
    "bot_reviews": "review_id long, userId string, reviewed_at timestamp, is_bot boolean",
}

USERS = [
    None,
    "",
    " u1",
    "U1",
    "u1",
    "u2",
    "u3",
    "u4",
    "u5",
    "ü",
    "hot",
    "hot",
    "hot",
    "hot",
]
ADS = [None, "", "a1", "a1", "a1", "a2", "a3", "a4"]
CAMPAIGNS = ["", "c1", "c1", "c1", "C1", "c2", "c3", "café", "café", "～", "😀"]
COUNTRIES = [None, "", "  ", "NA", " us", "US", "unknown", "ß"]
DEVICES = [None, "", "mobile", "Mobile ", "desktop", "tablet", "É", 'say "hi"\\\n']
REVENUES = [0.0, 0.1, 0.1, 0.25, 0.25, 1.0, 2.5, -3.0, 0.0000005, 1.0000005, 26.0]
EXTREME_REVENUES = [math.nan, math.inf, -math.inf, 1e9, -2e9]

# Offsets in seconds at or near slot, minute, window and session boundaries.
BOUNDARY_SECONDS = [
    0,
    0,
    1e-6,
    9.999999,
    10,
    30,
    59.999999,
    60,
    60.000001,
    120,
    299.999999,
    300,
    1800,
    3600,
]

# Payloads that are deliberately corrupted.
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "{}",
    "[]",
    "null",
    "ping",
    '{"eventId":"cut',
    '[{"eventId":"e1"}]',
]


def generate_edge_case_tables(seed=0):
    """Return generated rows for each input table, keyed by table name."""
    rng = random.Random(seed)
    history_days = [(2, 22), (2, 28), (3, 1), (3, 2), (3, 8), (3, 9), (3, 14), (3, 15)]
    log_days = [(3, 16), (3, 18), (3, 26), (3, 29)]
    history = [click(**_random_click_fields(rng, history_days)) for _ in range(700)]
    archive = [
        _to_bronze_row(row)
        for row in _random_messages(rng, history_days, 120)
        if rng.random() < 0.8
    ]
    return {
        "silver_history": history + rng.sample(history, 40),
        "click_log": _random_messages(rng, log_days, 500),
        "bronze_archive": archive + archive[10:25] + archive[20:30] + archive[-1:],
        "click_requests": [
            (request_id, row["timestamp"], row["value"] and row["value"].decode())
            for request_id, row in enumerate(_random_messages(rng, log_days, 150))
        ],
        "campaigns": [
            (
                "c1",
                "x",
                "America/New_York",
                date(2026, 3, 1),
                date(2026, 3, 9),
                Decimal(5),
            ),
            ("c2", "x", "Europe/Berlin", None, None, Decimal("0.50")),
            ("c3", None, "Nowhere/Special", None, date(2026, 3, 1), Decimal(0)),
            ("", "y", None, date(2026, 3, 9), None, Decimal(2)),
            ("café", "y", "Asia/Kolkata", None, None, None),
            ("idle", "z", "UTC", None, None, Decimal(1)),
        ],
        "click_corrections": _random_corrections(rng, history_days),
        "erasure_requests": [
            (erasure_id, user_id, datetime(2026, 3, 20))
            for erasure_id, user_id in enumerate([None, "", "u1", "u1", "stranger"])
        ],
        "bot_reviews": [
            (
                review_id,
                user_id,
                datetime(2026, 3, rng.choice([20, 26])),
                rng.choice([None, True, False]),
            )
            for review_id, user_id in enumerate(USERS[1:] * 2)
        ],
    }


def write_tables(data_dir, tables):
    """Write `tables` to `data_dir` as Parquet files; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _random_timestamp(rng, days):
    start = datetime(2026, *rng.choice(days)) + timedelta(
        minutes=rng.choice([-1, 0, 0, 420])
    )
    return start + timedelta(seconds=rng.choice(BOUNDARY_SECONDS))


def _random_click_fields(rng, days):
    outlier_time = rng.choice(
        [datetime(1969, 12, 31, 23, 59, 58), datetime(2036, 2, 7)]
    )
    event_time = outlier_time if rng.random() < 0.02 else _random_timestamp(rng, days)
    fields = {
        "event": (
            rng.choice(["", "undefined"])
            if rng.random() < 0.05
            else f"e{rng.randrange(900)}"
        ),
        "when": event_time,
        "revenue": rng.choice(EXTREME_REVENUES if rng.random() < 0.03 else REVENUES),
        "userId": rng.choice(USERS),
        "adId": rng.choice(ADS),
        "campaignId": rng.choice(CAMPAIGNS),
        "country": rng.choice(COUNTRIES),
        "device": rng.choice(DEVICES),
    }
    if rng.random() < 0.2:
        local_time = event_time - timedelta(hours=5)
        fields |= {
            "eventTime": f"{local_time.isoformat()}-05:00",
            "clickDate": local_time.date(),
        }
    return fields


def _random_messages(rng, days, count):
    invalid_fields = [
        {"cost": "$1"},
        {"eventTime": "10:00:00"},
        {"eventId": None},
        {"campaignId": None},
    ]
    rows = []
    for i in range(count):
        fields = _random_click_fields(rng, days + [(3, 15)])
        on_time = fields["when"].year == 2026 and fields["when"] >= datetime(
            2026, *days[0]
        )
        sent_at = (
            fields["when"]
            if on_time and rng.random() < 0.7
            else _random_timestamp(rng, days)
        )
        overrides = rng.choice(
            invalid_fields + [{"placement": "top"}, {"placement": None}] + [{}] * 30
        )
        payload = (
            rng.choice(MALFORMED_PAYLOADS)
            if rng.random() < 0.08
            else make_payload(**fields | overrides)
        )
        trailing_garbage = (
            " #end" if payload and payload.endswith("}") and rng.random() < 0.05 else ""
        )
        rows.append(
            message(
                2**33 + i // 2, payload and payload + trailing_garbage, sent_at, i % 2
            )
        )
    return rows


def _to_bronze_row(row):
    payload = None if row["value"] is None else row["value"].decode()
    return (
        row["topic"],
        row["partition"],
        row["offset"],
        row["timestamp"],
        None,
        payload,
    )


def _random_corrections(rng, days):
    rows = []
    for correction_id in range(150):
        record = click(**_random_click_fields(rng, days)) | rng.choice(
            [{}] * 6 + [{"cost": "n/a"}]
        )
        change_type = rng.choice(["upsert", "upsert", "delete", "DELETE", None])
        issued_at = datetime(2026, 3, rng.choice([20, 21]))
        rows.append(
            (
                correction_id,
                issued_at,
                change_type,
                *(record[field] for field in CLICK_FIELDS),
            )
        )
    return rows + rows[:10] + [(999, datetime(2026, 3, 22), "delete", *[None] * 8)]
