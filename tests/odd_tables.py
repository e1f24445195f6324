"""Small synthetic test tables with deliberately corrupt rows and malformed lines.

They cover two hot items, a hot user, a large group of items with identical raters, a chain of items
with overlapping raters, the minimum and maximum 64-bit IDs, nulls, duplicates, ties and ratings
with no exact floating-point representation.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tastemesh.sources.tables import TABLE_SCHEMAS

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
HOT_ITEM, WARM_ITEM, HOT_USER = 1000, 1001, -7
BASE_TIMESTAMP = datetime(2022, 1, 1, tzinfo=UTC)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_rng = random.Random(5)
USERS = [LOWEST_ID, HIGHEST_ID, 2**40, *range(57)]
ITEMS = [LOWEST_ID, HIGHEST_ID, -3, *range(27)]


def _random_rating():
    return _rng.choice(
        [0.0, 0.5, 1.0, 2.0, 2.5, 3.0, 3.7, 3.7, 4.0, 4.0, 5.0, -1.0, 10.0]
    )


def _random_timestamp():
    days = _rng.choice([-400, -30, 0, 0, 90])
    return BASE_TIMESTAMP + timedelta(days, hours=_rng.randint(-2, 2))


def _generate_history():
    pairs = [(user, HOT_ITEM) for user in USERS] + [
        (user, WARM_ITEM) for user in USERS[:35]
    ]
    for user in USERS:
        pairs += [(user, item) for item in _rng.sample(ITEMS, _rng.randint(0, 9))]
    pairs += [(HOT_USER, item) for item in [*ITEMS, *range(300, 312)]]
    pairs += [(item + 200, item) for item in range(303, 312)]
    pairs += [(user, item) for user in (1, 2, 3) for item in range(100, 125)]
    pairs += [
        (600 + item_offset + user_offset, 250 - item_offset)
        for item_offset in range(12)
        for user_offset in range(4)
    ]
    rows = [(user, item, _random_rating(), _random_timestamp()) for user, item in pairs]
    rows += _rng.sample(rows, 20)
    rows += [
        (user, item, _random_rating(), timestamp)
        for user, item, _, timestamp in _rng.sample(rows, 20)
    ]
    rows += [
        (user, item, _random_rating(), None) for user, item in _rng.sample(pairs, 10)
    ]
    invalid_ratings = [None, math.nan, math.nan, math.inf, -math.inf]
    rows += [
        (4, item, rating, BASE_TIMESTAMP)
        for rating in invalid_ratings
        for item in (5, 999)
    ]
    return [
        *rows,
        (None, 1, 3.0, BASE_TIMESTAMP),
        (1, None, 3.0, None),
        (None,) * 4,
        (900, 1, 2.0, None),
    ]


HISTORY = _generate_history()
RATED_PAIRS = [row[:2] for row in HISTORY]
REQUESTS = [*_rng.choices(RATED_PAIRS, k=130), (None, 1), (1, None)]
REQUESTS += [(777, 1), (1, 777), (7, 777)]
REQUESTS += [pair for pair in RATED_PAIRS if pair[0] == 20] + [
    (777, 777),
    (30, 100),
    (900, 1),
]
JUDGED_PAIRS = [
    (100, 101),
    (101, 100),
    (249, 250),
    (HOT_ITEM, WARM_ITEM),
    (HIGHEST_ID, LOWEST_ID),
]
JUDGED_PAIRS += [(5, 5), (None, 1), (1, 777), (777, 778), (300, 303), (239, 100)]


def _generate_events():
    new_user_pairs = [
        (800 + user, item) for user in range(4) for item in _rng.sample(ITEMS, 4)
    ]
    new_item_pairs = [(user, item) for user in (1, 2, 3) for item in (2000, 2001)] + [
        (850, 2002)
    ]
    pairs = [*_rng.choices(RATED_PAIRS, k=70), *new_user_pairs, (None, 1), (1, None)]
    pairs += _rng.sample(pairs, 40)
    changes = [(*pair, _random_rating(), False) for pair in new_item_pairs]
    for pair in pairs:
        payloads = [
            (_random_rating(), False),
            (None, True),
            (3.0, True),
            (math.nan, False),
            (None, False),
        ]
        changes.append((*pair, *_rng.choices(payloads, [12, 4, 1, 1, 1])[0]))
    rows = []
    for event_id, change in enumerate(changes):
        event_time = _random_timestamp()
        delay = timedelta(seconds=_rng.choice([0, 3600, 3601, 9_000_000]))
        rows.append(
            (
                event_id,
                *change,
                None if event_id % 17 == 9 else event_time,
                event_time + delay,
            )
        )
    rows += _rng.sample(rows, 25)
    _rng.shuffle(rows)
    return rows


EVENTS = _generate_events()

EDGE_CASE_LINES = [
    "",
    "1",
    "1;2;3",
    '"1","2","3"',
    " +007 ,\t2 , 3.5e+00 ,x,y",
    "1,2.0,3",
    f"{HIGHEST_ID + 1},2,3",
    "4,2,NaN",
    "4,3,1e999",
    "4,4",
    '5,6,.5,0,a "stray quote, and ümlauts',
]


def _generate_file_lines(prefix, header, rows):
    lines = [
        ",".join("" if value is None else str(value) for value in row) for row in rows
    ]
    midpoint = len(lines) // 2
    lines_by_file = {
        f"{prefix} 10+.csv": [*header, *lines[:midpoint], *header, *EDGE_CASE_LINES],
        f"_{prefix}-2.csv.gz": [
            f"{line}\r" for line in [*lines[midpoint:], lines[midpoint], lines[0]]
        ],
    }
    numbered_lines = [
        (name, *line)
        for name, file_lines in lines_by_file.items()
        for line in enumerate(file_lines, start=1)
    ]
    return [*numbered_lines, (f"{prefix}-fragment.csv", 7, "8,9,1.5")]


TABLES = {
    "ratings": HISTORY,
    "requests": REQUESTS,
    "judged_pairs": JUDGED_PAIRS,
    "rating_events": EVENTS,
    "rating_lines": _generate_file_lines(
        "ratings", ["user,item,stars"], [row[:3] for row in HISTORY]
    ),
    "request_lines": _generate_file_lines("requests", ["user,item"], REQUESTS),
    "pair_lines": _generate_file_lines("pairs", [], JUDGED_PAIRS),
}


def write_rows(path: Path, table_name: str, rows) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    for table_name, rows in tables.items():
        write_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)
