"""Small edge-case test datasets. All values, including the corrupt lines, are synthetic."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farflung.sources.layouts import CONNECTIONS, FACTS, Layout

START_TIME = datetime(2025, 1, 6, tzinfo=UTC)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "floats": pa.list_(pa.float32()),
}
_LINE_SCHEMA = {"line_id": "bigint", "file_name": "string", "line": "string"}
_CENTRE_KEY_SCHEMA = {"centre_id": "bigint", "set_name": "string"}
_SCHEMAS = {
    "trans_facts": {"fact_id": "bigint", **FACTS.types},
    "fact_feed": {
        "fact_id": "bigint",
        "revision": "int",
        "sent_at": "timestamp",
        **FACTS.types,
    },
    "fact_lines": _LINE_SCHEMA,
    "fact_centres": _CENTRE_KEY_SCHEMA | dict.fromkeys(FACTS.features, "double"),
    "net_connections": {"conn_id": "bigint", **CONNECTIONS.types},
    "conn_feed": {"conn_id": "bigint", "seen_at": "timestamp", "sent_at": "timestamp"}
    | dict(CONNECTIONS.types),
    "conn_lines": _LINE_SCHEMA,
    "conn_centres": _CENTRE_KEY_SCHEMA | dict.fromkeys(CONNECTIONS.numeric, "double"),
    "attack_types": {"attack": "string", "category": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "floats", "label": "int"},
}

# The last two values sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
SERVICES = [
    "web",
    "Web",
    "web ",
    "",
    "café",
    "café",
    "it's \\${a}`",
    "～",
    "\U0001f600",
]
LABELS = [
    "normal.",
    "normal",
    "Normal.",
    "tide.",
    "tide",
    "tide..",
    "rake.",
    "new.",
    ".",
    None,
]
BAD_NUMBERS = [
    "",
    " 1",
    "1 ",
    "+1",
    "1.",
    ".5",
    "1e3",
    "NaN",
    "-",
    "١",
    "1d",
    "9" * 400,
]
EDGE_NUMBERS = ["-0", "0" * 30 + "7", "2147483647", "2147483648", "-2147483648", "1.50"]

Row = dict[str, object]
Rows = dict[str, list[Row]]


def write_tables(folder: Path, tables: Rows) -> str:
    """Write all tables to ``folder`` as Parquet. Those not in ``tables`` are written empty."""
    for name in _SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def to_arrow_table(name: str, rows: list[Row]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in _SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def fact(**overrides) -> Row:
    return (
        dict(zip(FACTS.columns, (202443, 20241021, 500, 70, 14, 1, 9.5, 1))) | overrides
    )


def make_connection(**overrides) -> Row:
    defaults = {
        "protocol_type": "tcp",
        "service": "web",
        "flag": "DONE",
        "label": "normal.",
    }
    return (
        dict.fromkeys(CONNECTIONS.columns, 0)
        | defaults
        | {"rerror_rate": 0.1}
        | overrides
    )


def to_csv_line(row: Row, layout: Layout, separator: str = ",") -> str:
    return separator.join(
        "" if row[name] is None else str(row[name]) for name in layout.columns
    )


def with_sequential_ids(id_column: str, rows: list[Row], start: int = 1) -> list[Row]:
    return [row | {id_column: row_id} for row_id, row in enumerate(rows, start)]


def _lines(texts: list[str]) -> list[Row]:
    return [
        {
            "line_id": line_id,
            "file_name": f"part {line_id % 3}" if text else "blank",
            "line": text,
        }
        for line_id, text in enumerate(texts)
    ]


def _centres(centre_sets: dict[str, list[Row]], layout: Layout) -> list[Row]:
    """Build centre rows with descending IDs, so that row order differs from ID order."""
    rows = [
        {"set_name": name}
        | {feature: float(centre[feature]) for feature in layout.numeric}
        for name, centres in centre_sets.items()
        for centre in centres
    ]
    return with_sequential_ids("centre_id", rows[::-1], 2**33)[::-1]


def _random_fact(rng: random.Random) -> Row:
    return fact(
        wk_id=rng.choice([202443, 202444]),
        trans_dt=20241021 + rng.randrange(9),
        fcc_cd=rng.randrange(10**6),
        shop_cd=rng.choice([70, 70, 3, 12000]),
        trans_qty=rng.randrange(-3, 9),
        trans_amt=round(rng.gauss(10, 40), 2),
        label=rng.choice([1, 1, 1, 0, None]),
    )


def _random_connection(rng: random.Random) -> Row:
    return make_connection(
        duration=rng.randrange(50),
        service=rng.choice(SERVICES),
        flag=rng.choice(["DONE"] * 8 + ["RESET", None]),
        src_bytes=int(rng.paretovariate(0.5)),
        dst_bytes=10**9 + rng.randrange(90),
        serror_rate=rng.randrange(100) / 100,
        label=rng.choice(LABELS),
    )


def awkward() -> Rows:
    """Build a dataset of edge cases.

    Covers ties, constant and offset columns, invalid values, unusual strings, duplicate deliveries
    and late-arriving rows. A third of each table is one repeated outlier, so that many rows tie
    at every threshold.
    """
    rng = random.Random(7)
    invalid_values = [None, math.nan, math.inf, -math.inf]

    facts = [_random_fact(rng) for _ in range(650)]
    facts += [fact(trans_qty=400, label=i % 2) for i in range(350)]
    facts += [fact(trans_amt=value) for value in invalid_values] + [
        fact(wk_id=None),
        fact(wk_id=202001),
    ]
    facts += [fact(trans_qty=900 + i // 2, label=0) for i in range(12)]
    facts += [fact(trans_qty=4)] * 3
    rng.shuffle(facts)
    fact_centre_sets = {
        "live": [
            fact(trans_qty=5),
            fact(trans_qty=3),
            fact(trans_qty=3),
            fact(fcc_cd=10**12),
        ]
        + [_random_fact(rng) | {"trans_typ_nbr": 99} for _ in range(8)],
        "Z": [fact()],
        "ä": [_random_fact(rng) for _ in range(5)] + [fact(trans_qty=401)],
    }
    fact_feed = [
        row | {"fact_id": fact_id, "revision": revision, "sent_at": START_TIME}
        for fact_id in range(990, 1090)
        for revision, row in enumerate(rng.sample(facts, 2) + [fact(trans_amt=None)], 1)
        if rng.random() < 0.6
    ]

    connections = [_random_connection(rng) for _ in range(650)]
    connections += [make_connection(hot=30, urgent=2, land=1, label="tide.")] * 350
    connections += [
        make_connection(serror_rate=value, service="broken") for value in invalid_values
    ]
    connections += [
        make_connection(num_root=5 + i // 2, label="rake.") for i in range(12)
    ]
    connections += [
        make_connection(duration=4, dst_bytes=10**9, serror_rate=z) for z in (0.0, -0.0)
    ]
    connections = [
        row | {"dst_bytes": row["dst_bytes"] or 10**9} for row in connections
    ]
    rng.shuffle(connections)
    conn_centre_sets = {
        "live": [
            make_connection(duration=value, dst_bytes=10**9)
            for value in (5, 3, 3, 10**9)
        ]
        + [_random_connection(rng) | {"num_shells": 0.5} for _ in range(8)],
        "one": [make_connection()],
    }
    feed_rows = rng.sample(connections, 150)
    feed_rows += [
        make_connection(
            num_shells=50, service=rng.choice(["web", "novel", None]), protocol_type=""
        )
        for _ in range(150)
    ]
    event_times = [START_TIME + timedelta(minutes=10 * step) for step in range(-30, 30)]
    event_times += [START_TIME + timedelta(minutes=300, microseconds=1), None]
    send_times = [START_TIME + timedelta(hours=step) for step in range(60)]
    conn_feed = [
        row | {"seen_at": rng.choice(event_times), "sent_at": rng.choice(send_times)}
        for row in with_sequential_ids("conn_id", feed_rows)
    ]

    numeric_strings = BAD_NUMBERS + EDGE_NUMBERS
    fact_lines = [to_csv_line(row, FACTS, rng.choice(",;")) for row in facts]
    fact_lines += [
        to_csv_line(fact(**{name: text}), FACTS)
        for name in ("trans_qty", "trans_amt")
        for text in numeric_strings
    ]
    fact_lines += [
        "",
        ",".join(FACTS.columns),
        to_csv_line(fact(trans_amt="1,5"), FACTS, ";"),
    ]
    fact_lines += [
        to_csv_line(fact(), FACTS) + suffix for suffix in (",", ";", " ", "\u0085")
    ]
    conn_lines = [to_csv_line(row, CONNECTIONS) for row in connections]
    conn_lines += [
        to_csv_line(make_connection(**{name: text}), CONNECTIONS)
        for name in ("duration", "src_bytes", "serror_rate")
        for text in numeric_strings + ["9223372036854775808"] * (name != "serror_rate")
    ]
    conn_lines += [
        "",
        conn_lines[0] * 50,
        to_csv_line(make_connection(service='"a;b'), CONNECTIONS),
    ]

    vectors = [[rng.gauss(0, 1) for _ in range(63)] + [2.0] for _ in range(180)]
    vectors += [None, [], [1.0] * 63, [1.0] * 65] + [
        [value] + [1.0] * 63 for value in invalid_values
    ]
    return {
        "trans_facts": with_sequential_ids("fact_id", facts),
        "fact_centres": _centres(fact_centre_sets, FACTS),
        "fact_feed": rng.sample(fact_feed * 2, len(fact_feed) * 3 // 2),
        "fact_lines": _lines(fact_lines),
        "net_connections": with_sequential_ids("conn_id", connections),
        "conn_centres": _centres(conn_centre_sets, CONNECTIONS),
        "conn_feed": rng.sample(conn_feed * 2, len(conn_feed) * 3 // 2),
        "conn_lines": _lines(conn_lines),
        "attack_types": [
            {"attack": "tide", "category": "flood"},
            {"attack": "rake", "category": "scan"},
        ],
        "embeddings": with_sequential_ids(
            "vec_id", [{"embedding": vector, "label": None} for vector in vectors]
        ),
    }


def single() -> Rows:
    """Build a dataset with one valid row per table, so that every feature is constant.

    The feed rows differ from the historical rows.
    """
    return unusable() | {
        "trans_facts": with_sequential_ids("fact_id", [fact(trans_amt=None), fact()]),
        "fact_lines": _lines([to_csv_line(fact(), FACTS)]),
        "net_connections": with_sequential_ids(
            "conn_id", [make_connection(hot=None), make_connection(label="tide.")]
        ),
        "conn_lines": _lines([to_csv_line(make_connection(), CONNECTIONS)]),
        "embeddings": [{"vec_id": 1, "embedding": [0.5] * 64, "label": 3}],
    }


def unusable() -> Rows:
    """Build a dataset with valid feeds but no valid rows in the historical or raw line tables."""
    return empty() | {
        "trans_facts": with_sequential_ids("fact_id", [fact(trans_amt=math.nan)]),
        "fact_feed": [fact(fact_id=9, revision=1, sent_at=START_TIME, trans_qty=7)],
        "fact_lines": _lines([""]),
        "net_connections": with_sequential_ids("conn_id", [make_connection(hot=None)]),
        "conn_feed": [
            make_connection(
                conn_id=9, seen_at=START_TIME, sent_at=START_TIME, hot=7, flag="NEW"
            )
        ],
        "conn_lines": _lines(["1,2"]),
        "embeddings": [{"vec_id": 1, "embedding": None, "label": 3}],
    }


def empty() -> Rows:
    """Build a dataset in which only the centre tables have rows."""
    return {
        "fact_centres": _centres(
            {"live": [fact(), fact(trans_qty=2)], "b": [fact()]}, FACTS
        ),
        "conn_centres": _centres(
            {"live": [make_connection(hot=1), make_connection(hot=2)]}, CONNECTIONS
        ),
    }


DATASETS = {"awkward": awkward, "single": single, "unusable": unusable, "empty": empty}
