"""Synthetic shop dataset with frequent edge cases. The malformed lines are test data, not real records."""

import csv
import io
import random
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfrank.sources.event_files import HEADER
from shelfrank.sources.shop import TABLES
from tests.support import START

PRODUCTS = [-3, 0, 2**62, *range(1, 68)]
USERS = [-(2**40), 0, 2**63 - 1, *range(1, 22)]
EVENT_TYPES = (
    ["view"] * 8 + ["cart"] * 5 + ["purchase"] * 2 + ["wishlist", "View", "cart ", None]
)
CATEGORY_CODES = [
    "home.lamp",
    "Home.Lamp",
    " padded ",
    "with, comma",
    "größe",
    "𝔘nicode",
    "～wide",
    "\\N",
    "",
    None,
]
SESSIONS = ["a", "b", "A", "undefined", "", None]
PRICES = [None, -4.0, 0.0, 0.25, 1.0, 9.5, 9.5, 20.0, 700.0]

MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    "x," * 100_000,
    '"a,b",' * 30_000,
    HEADER,
    ",,,,,,,,",
    "#not a comment,view",
    "2024-01-11 10:00:00 UTC,view,5",
    "2024-01-11 10:00:00 UTC,view,5,1,,,2.5,3,a,surplus",
    '"2024-01-11 10:00:00 UTC","view","5","","","a\\","2.5","3",""',
    "2024-02-30 10:00:00 UTC,view,5,1,,,2.5,3,a",
    "2024-01-11T01:00:00.25+02:00,purchase, 5 ,+1,,,1e1,003,a",
    "2024-01-11 10:00:00,cart,5x,1,,,2.5,3,a",
    "2024-01-11 10:00:00Z,cart,5,9223372036854775808,,,2.5,3,a",
    "2024-01-11 10:00:00Z,cart,5,1,,,NaN,3,a",
    "2024-01-11 10:00:00Z,cart,5,1,,,2.5, ,a",
]


def events(count, first_day, days, seed, products=PRODUCTS[:60]):
    """Generate events with coarse-grained timestamps, exact duplicates and skew toward one product and one user."""
    rng = random.Random(seed)

    def generate_event():
        event_time = START + timedelta(
            days=first_day + rng.randrange(2 * days) / 2,
            microseconds=rng.choice([0, 0, 1]),
        )
        product_id = rng.choice(
            [products[0], rng.choice([None, *products[:8]]), rng.choice(products)]
        )
        category_id = rng.choice([(product_id or 0) % 4] * 6 + [7, None])
        price = None if product_id == 9 else rng.choice(PRICES)
        event_type = "purchase" if product_id == 10 else rng.choice(EVENT_TYPES)
        user_id = rng.choice([USERS[0], rng.choice([None, *USERS]), rng.choice(USERS)])
        return (
            rng.choice([event_time] * 12 + [None]),
            event_type,
            product_id,
            {11: None, 12: 2**50}.get(product_id, category_id),
            rng.choice(CATEGORY_CODES),
            rng.choice(["x", "y", None]),
            price,
            user_id,
            rng.choice(SESSIONS),
        )

    rows = [generate_event() for _ in range(count)]
    return rows + rng.sample(rows, count // 20)


def as_line(row):
    buffer = io.StringIO()
    event_time = row[0] and row[0].strftime("%Y-%m-%d %H:%M:%S.%f UTC")
    csv.writer(buffer, lineterminator="").writerow([event_time, *row[1:]])
    return buffer.getvalue()


def vectors(count, seed, size=15):
    """Generate sparse non-negative factors with all-zero rows, duplicates, scalar multiples and near-duplicates."""
    rng = np.random.default_rng(seed)
    factors = (
        rng.exponential(0.3, (count, size)) * (rng.random((count, size)) < 0.5)
    ).astype(np.float32)
    factors[1::9] = factors[0]
    factors[2::17] = 2 * factors[0]
    factors[3::13] = factors[3] + np.float32(0.02) * rng.random(
        factors[3::13].shape, np.float32
    )
    factors[4::11] = 0
    return factors


def write_table(path, table_name, rows):
    schema = to_arrow_schema(TABLES[table_name])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write(output_dir):
    rng = random.Random(0)
    logged_events = events(900, first_day=1, days=8, seed=1)
    late_events = events(120, first_day=0, days=9, seed=2)
    incoming_events = [
        *events(300, first_day=9, days=3, seed=3, products=PRODUCTS),
        *late_events,
        *rng.sample(logged_events, 60),
    ]
    lines = [*map(as_line, incoming_events), *MALFORMED_LINES]
    rng.shuffle(lines)
    requests = [
        (n, START, rng.choice([None] * 8 + USERS), rng.choice([None] * 20 + PRODUCTS))
        for n in range(90)
    ]
    requests += [(90, START, None, 12), (91, START, 3, 9), (92, START, 777, 777)]
    directions = np.random.default_rng(4).standard_normal((5, 15))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    tables = {
        "shop_events": logged_events,
        "event_lines": [
            (f"part {part}.csv", line_number, line)
            for part in range(3)
            for line_number, line in enumerate([HEADER, *lines[part::3]], start=1)
        ],
        "rec_requests": requests + requests[:9],
        "user_factors": zip(
            [*USERS[:-4], 500], vectors(len(USERS) - 3, seed=5).tolist()
        ),
        "product_factors": zip(
            PRODUCTS[:50] + PRODUCTS[55:], vectors(len(PRODUCTS) - 5, seed=6).tolist()
        ),
        "hash_directions": zip([9, 2, 7, 1, 4], directions.tolist()),
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
