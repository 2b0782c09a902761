"""Small synthetic wallet tables of edge-case values. All names and text are fictional test data.

Timestamps are sampled from a short list so that ties and window boundary values are frequent, and
include New York's daylight saving time gap. Only keys and non-nullable columns are well formed.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DAYS_BY_MONTH = {1: [31], 2: [1, 2, 14, 15, 29], 3: [1, 9, 10, 11, 15, 30, 31], 4: [1]}
DAYS = [date(2024, month, day) for month, days in DAYS_BY_MONTH.items() for day in days]
CLOCK_TIMES = [
    "00:00",
    "00:00:00.000001",
    "02:00",
    "02:30",
    "06:00",
    "12:00",
    "23:59:59.5",
]
TIMES = [
    datetime.fromisoformat(f"{day} {clock}") for day in DAYS for clock in CLOCK_TIMES
] + [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 1, 23, 59, 59),
    datetime(2024, 11, 3, 5, 30),
    datetime(2099, 12, 31),
]
TEXTS = [
    "",
    " ",
    "a",
    "A",
    " a ",
    "ab",
    "NULL",
    "É",
    "é",
    "é",
    "a\r\nb",
    "\ta",
    "'\"",
    "猫",
]
DEVICE_TIMES = [
    "2024-03-10 02:30:00",
    " 2024-03-01T23:59:59.999999 ",
    "2024-02-29",
    "1900-01-01 00:00:00.5",
    "1899-12-31",
    "2023-02-29",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "2024-03-01 10:00",
    "2024-03-01 10:00:00.",
    "2024-03-01 10:00:00.1234567",
    "2024-03-01 10:00:00Z",
    "2024-03-01\n",
    "\t2024-03-01",
    "2024-3-1",
    "２０２４-03-01",
    " 0000-00-00 00:00:00",
    "1709251200",
    "  ",
]

TIME = pa.timestamp("us")
MONEY = pa.decimal128(14, 2)
VALUES_BY_TYPE = {
    pa.int64(): [1, 2, 3],
    pa.int32(): [0, -1],
    pa.int16(): [0, 4],
    pa.bool_(): [True, False],
    pa.string(): TEXTS,
    pa.binary(): [b"", b"\x00\xff", b"x" * 70_000],
    pa.float64(): [0.0, 2.5, float("nan"), float("inf")],
    pa.date32(): DAYS,
    pa.decimal128(20, 0): [Decimal(0), Decimal(2**64 - 1)],
    pa.list_(pa.float32()): [[], [None], [0.5, float("nan"), None]],
    TIME: TIMES,
    MONEY: [Decimal(text) for text in ("0.00", "-0.01", "12.50", "999999999999.99")],
}

ACCOUNT_COLUMNS = {
    "holder_name": pa.string(),
    "email": pa.string(),
    "branch_id": pa.int64(),
    "tier": pa.string(),
    "balance": MONEY,
    "is_active": pa.bool_(),
    "updated_at": TIME,
}
COLUMNS_BY_TABLE = {
    "load_control": {
        "id": pa.int64(),
        **dict.fromkeys(
            ["schema_name", "table_name", "dest_location", "file_name"], pa.string()
        ),
        "is_incremental": pa.int32(),
        "window_column": pa.string(),
        **dict.fromkeys(
            ["last_modified", "window_start", "window_end", "executed_at"], TIME
        ),
    },
    "field_map": {
        "table_id": pa.int64(),
        "pos": pa.int32(),
        "source_field": pa.string(),
        "destination_field": pa.string(),
    },
    "source_conn": {"id": pa.int64(), "jdbc_url": pa.string()},
    "branches": {
        "branch_id": pa.int64(),
        "branch_name": pa.string(),
        "district": pa.string(),
        "opened_on": pa.date32(),
        "updated_at": TIME,
    },
    "accounts": {"account_id": pa.int64(), **ACCOUNT_COLUMNS},
    "account_edits": {
        "edit_id": pa.int64(),
        "account_id": pa.int64(),
        "op": pa.string(),
        **ACCOUNT_COLUMNS,
        "committed_at": TIME,
    },
    "transfers": {
        **dict.fromkeys(
            ["transfer_id", "account_id", "peer_account_id", "branch_id"], pa.int64()
        ),
        "channel": pa.string(),
        "status": pa.string(),
        "amount": MONEY,
        "memo": pa.string(),
        "value_date": pa.date32(),
        **dict.fromkeys(["booked_at", "inserted_at", "updated_at"], TIME),
    },
    "landed_transfers": {
        "transfer_id": pa.int64(),
        "account_id": pa.int64(),
        "status": pa.string(),
        "amount": MONEY,
        "memo": pa.string(),
        "booked_at": TIME,
        "loaded_at": TIME,
    },
    "access_log": {
        "account_id": pa.int64(),
        **dict.fromkeys(["activity", "client_addr", "user_agent"], pa.string()),
        "latency_ms": pa.int32(),
        "logged_at": pa.string(),
        "received_at": TIME,
    },
    "case_notes": {
        "note_id": pa.int64(),
        "account_id": pa.int64(),
        "subject": pa.string(),
        "body": pa.string(),
        "attachment": pa.binary(),
        "details": pa.string(),
        "urgency": pa.int16(),
        "rating": pa.float64(),
        "trace_no": pa.decimal128(20, 0),
        "created_at": TIME,
    },
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "lineitem": {"l_orderkey": pa.int64(), "l_shipdate": TIME},
}
CONFIGURATION_TABLES = ("load_control", "field_map", "source_conn")

# table, file name, incremental flag, window column, window start, width (h), last_modified offset (h)
LOADS = [
    ("transfers", "daily", 1, "BOOKED_AT", "2024-03-09 02:30", 24, 24),
    (
        "transfers",
        "by value [1]",
        1,
        "value_date",
        "2024-03-09 00:00:00.000001",
        72,
        50,
    ),
    ("transfers", "reversed", 1, "updated_at", "2024-03-11", -24, -1),
    ("transfers", "unbounded", 1, "inserted_at", None, 0, 0),
    ("transfers", "by text", 1, "memo", "2024-03-01", 24, 0),
    ("transfers", "100% é", 0, None, None, 0, 0),
    ("access_log", "instant", 1, "received_at", "2024-03-30 23:59:59.5", 0, 0),
    ("account_edits", "future", 1, "committed_at", "2099-12-30", 12, 13),
    ("branches", "padded", 1, " opened_on", "2024-03-01", 24, 1),
    ("branches", "shared", 0, None, None, 0, 0),
    ("accounts", "shared", 7, None, None, 0, 0),
    ("accounts", "all", 0, "updated_at", "2024-03-01", 24, 1),
    ("case_notes", "notes", 0, None, None, 0, 0),
    ("case_notes", None, 1, "created_at", "2024-03-01", 24, 1),
    ("Transfers", "other case", 0, None, None, 0, 0),
    ("landed_transfers", "no source", 0, None, None, 0, 0),
    (None, "no table", 1, None, None, 0, 0),
    ("branches", "no flag", None, None, None, 0, 0),
]
MAPPINGS = {
    0: [
        ("Amount", "memo"),
        ("memo", "amount"),
        ("amount", "a`b.c d"),
        ("transfer_id", "select"),
    ],
    3: [("value_date", "Value_Date"), ("value_date", "again")],
    33: [("tier", "x"), ("email", "X"), (" email", ""), (None, None), ("balance", "")],
    1000: [("a", "b"), ("b", "B"), (None, None)],
}


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    for name, rows in _generate_edge_case_rows(random.Random(seed)).items():
        _write_table(output_dir, name, rows)


def write_empty_tables(output_dir: Path, configured: bool) -> None:
    """Write empty tables. If ``configured``, populate the config tables with edge-case rows."""
    for name, rows in _generate_edge_case_rows(random.Random(0)).items():
        _write_table(
            output_dir,
            name,
            rows if configured and name in CONFIGURATION_TABLES else [],
        )


def _write_table(output_dir: Path, name: str, rows: list[dict]) -> None:
    table = pa.Table.from_pylist(rows, pa.schema(COLUMNS_BY_TABLE[name]))
    pq.write_table(table, output_dir / f"{name}.parquet")


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[dict]]:
    def make_row(table: str, **overrides: object) -> dict:
        sampled = {
            name: rng.choice(VALUES_BY_TYPE[dtype])
            for name, dtype in COLUMNS_BY_TABLE[table].items()
        }
        return {
            name: value for name, value in sampled.items() if rng.random() > 0.2
        } | overrides

    def random_timestamp() -> datetime:
        return rng.choice(TIMES)

    def random_account_id() -> int:
        return rng.choice([7, rng.randrange(30), rng.randrange(60)])

    def make_edit(edit_id: int) -> dict:
        op = rng.choice("IUUUDd")
        tier = rng.choice(["a", "A", None])
        timestamps = {
            "updated_at": random_timestamp(),
            "committed_at": random_timestamp(),
        }
        return make_row(
            "account_edits",
            edit_id=edit_id,
            account_id=random_account_id(),
            op=op,
            tier=tier,
            **timestamps,
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 3)

    transfers = [
        make_row(
            "transfers",
            transfer_id=2**60 + 3 * i,
            account_id=random_account_id(),
            inserted_at=random_timestamp(),
        )
        for i in range(400)
    ]
    load_times = [datetime(2024, 3, 15), *rng.sample(TIMES[:60] + TIMES[80:], 9)]
    target_rows = []
    for transfer in transfers:
        for loaded_at in rng.sample(load_times, rng.choice([0, 0, 0, 1, 1, 2, 3])):
            changes = rng.choice(
                [{}, {}, {"memo": rng.choice(TEXTS)}, {"amount": None}]
            )
            booked_at = transfer.get("booked_at") or random_timestamp()
            target_rows.append(
                transfer | changes | {"booked_at": booked_at, "loaded_at": loaded_at}
            )
    requests = [
        make_row("access_log", logged_at=text, received_at=random_timestamp())
        for text in [*DEVICE_TIMES, None] * 8
    ]
    return {
        "load_control": [
            _make_control_row(3 * n, *load) for n, load in enumerate(LOADS)
        ][::-1],
        "field_map": [
            {
                "table_id": load_id,
                "pos": 2 * pos - 1,
                "source_field": src,
                "destination_field": dst,
            }
            for load_id, entries in MAPPINGS.items()
            for pos, (src, dst) in enumerate(entries)
        ][::-1],
        "source_conn": [{"id": 2, "jdbc_url": "jdbc:none://elsewhere.invalid/"}],
        "branches": [make_row("branches", branch_id=i) for i in range(5)],
        "accounts": [make_row("accounts", account_id=i) for i in range(0, 50, 2)],
        "account_edits": add_duplicates([make_edit(i) for i in range(150)]),
        "transfers": transfers[40:],
        "landed_transfers": add_duplicates(target_rows),
        "access_log": add_duplicates(requests),
        "case_notes": [make_row("case_notes", note_id=i) for i in range(20)],
        "embeddings": [make_row("embeddings", vec_id=i) for i in range(20)],
        "lineitem": add_duplicates(
            [make_row("lineitem", l_orderkey=1) for _ in range(200)]
        ),
    }


def _make_control_row(
    load_id,
    table,
    file_name,
    is_incremental,
    window_column,
    start,
    width,
    modified_offset_hours,
) -> dict:
    start = start and datetime.fromisoformat(start)
    return {
        "id": load_id,
        "schema_name": "wallet" if load_id % 2 else None,
        "table_name": table,
        "dest_location": "lake/",
        "file_name": file_name,
        "is_incremental": is_incremental,
        "window_column": window_column,
        "last_modified": start and start + timedelta(hours=modified_offset_hours),
        "window_start": start,
        "window_end": start and start + timedelta(hours=width),
        "executed_at": datetime(2024, 5, 1, 2) if load_id % 2 else None,
    }
