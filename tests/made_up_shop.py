"""Source tables made up for the tests. All names, emails and garbled text are invented."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from martsmith.sources.shop_schema import CHANNELS, ORDER_STATUSES, SEGMENTS, SOURCES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}


def write_source_file(path, table_name, records):
    """Write tuples to a single Parquet file using the source table's schema."""
    columns = SOURCES[table_name].columns
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in columns.items()}
    )
    rows = [dict(zip(columns, record, strict=True)) for record in records]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write(source_dir, tables):
    """Write all source tables to ``source_dir``. Any missing from ``tables`` are written empty."""
    for name in SOURCES:
        write_source_file(
            source_dir / f"{name}.parquet" / "0.parquet", name, tables.get(name, [])
        )
    return str(source_dir)


def make_clean_tables():
    """Return tables with two customers and two orders that pass all data quality checks."""
    timestamp = datetime(2023, 1, 1)
    price = Decimal("10.10")
    cost = Decimal("6.00")
    return {
        "customers": [
            (
                1,
                "Ada",
                "Ash",
                "Ada@shop.test",
                "Brno",
                "Czechia",
                "consumer",
                timestamp,
                timestamp,
            ),
            (
                2,
                "Bo",
                "Birch",
                "bo@shop.test",
                "Lima",
                "Peru",
                "enterprise",
                timestamp,
                timestamp,
            ),
        ],
        "products": [
            (
                1,
                "SKU-1",
                "Lamp",
                "Lighting",
                None,
                cost,
                price,
                True,
                timestamp,
                timestamp,
            )
        ],
        "employees": [(1, "Cy", "Cedar", "sales_rep", "EMEA")],
        "order_headers": [
            (
                1,
                1,
                1,
                "delivered",
                date(2025, 3, 1),
                date(2025, 3, 4),
                "web",
                timestamp,
                timestamp,
            ),
            (
                2,
                1,
                None,
                "pending",
                date(2025, 8, 1),
                None,
                "store",
                timestamp,
                timestamp,
            ),
        ],
        "order_items": [
            (1, 1, 1, 1, price, Decimal(15)),
            (2, 2, 1, 2, price, Decimal(0)),
        ],
        "payments": [(1, 1, "paypal", Decimal("8.59"), timestamp)],
        "region_country_map": [("Czechia", "EMEA")],
    }


# Low cardinality makes ties common. The timestamps fall on both sides of every boundary used by
# the jobs, and include the hours skipped and repeated by New York's DST transitions.
PAST_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2022-12-31 23:59:59.999999",
        "2023-01-01 00:00:00",
        "2024-03-03 02:30:00",
        "2024-03-10 02:30:00",
        "2024-03-10 02:30:00.250",
        "2024-06-01 00:00:00",
        "2024-11-03 01:30:00",
        "2025-01-01 00:00:00",
        "2025-07-01 15:30:00",
        "2025-09-30 12:00:00",
        "2025-10-01 00:00:00",
        "2025-12-31 23:00:00",
    )
]
RECENT_TIMESTAMPS = [datetime(2026, 1, day) for day in (1, 2, 5, 11, 15, 21, 30)]
DAYS = [time.date() for time in PAST_TIMESTAMPS] + [
    date(2026, 1, 1),
    date(2026, 4, 1),
    date(2026, 4, 2),
]
EDGE_CASE_STRINGS = [
    "Ana",
    "ana ",
    "",
    'a "b", c',
    "two\nlines",
    "Zoë",
    "back\\slash",
    "#1",
    "NULL",
    '"',
]
EMAILS = ["a@x.test", "A@X.test", " a@x.test ", "ÍRIS@x.test", "íris@x.test", "", " "]
COUNTRIES = [None, "", "Peru", "peru", "Peru ", "Chad", "Upper, Lower", "Unknown"]
SKUS = ["A-1", "a-1", " B-2 ", "í-i", "Í-I", "", "C-3"]
PRICES = [
    Decimal(text) for text in ("10.10", "10.10", "0", "0.05", "-3.33", "99999.99")
]
DISCOUNTS = [
    Decimal(text) for text in ("0", "0", "15", "50", "33.33", "100", "-5", "150")
]


def make_edge_case_tables(seed=7):
    """Generate tables with nulls, ties, duplicates, orphaned foreign keys and edge-case strings."""
    rng = random.Random(seed)
    choice = rng.choice
    customer_ids = [-4, 1, 2, 3, 5, 8, 13, 21, 2**40]
    product_ids = [1, 2, 3, 4, 5, 6, 2**35]
    employee_ids = [1, 2, 3]
    order_ids = [-1, *range(1, 60), 2**41]

    def choice_or_null(values):
        return choice([*values, *values, *values, None])

    def make_customer_attributes(customer_id):
        customer_emails = [f"c{customer_id}@x.test", f"C{customer_id}@X.test"]
        email = (
            choice(EMAILS + customer_emails)
            if customer_id > 3
            else choice(customer_emails)
        )
        location = choice([None, "", "Lisbon"]), choice(
            COUNTRIES[: 2 + abs(customer_id) % 7]
        )
        return (
            choice(EDGE_CASE_STRINGS),
            choice(EDGE_CASE_STRINGS),
            email,
            *location,
            choice([*SEGMENTS[:1] * 5, "vip"]),
        )

    def random_status():
        return choice([*ORDER_STATUSES * 3, "Cancelled", "", ' a,"b"\n'])

    def random_channel():
        return choice([*CHANNELS * 3, "Web", ""])

    def random_customer_id():
        return choice([1, 1, 1, *customer_ids, 404])

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    def make_customer_change(change_seq):
        op = choice(["insert", "update", "update", "delete", "DELETE"])
        customer_id = random_customer_id()
        values = (
            [None] * 6
            if op == "delete" or rng.random() < 0.1
            else make_customer_attributes(customer_id)
        )
        return (
            change_seq,
            op,
            customer_id,
            *values,
            choice(PAST_TIMESTAMPS[-1:] + RECENT_TIMESTAMPS),
            choice(PAST_TIMESTAMPS + RECENT_TIMESTAMPS),
        )

    def make_order_event(event_id):
        ids = event_id, rng.randrange(100, 180), choice([*order_ids, 70, 71])
        foreign_keys = (
            choice_or_null([random_customer_id(), 77]),
            choice_or_null([*employee_ids, 9]),
            choice_or_null([*product_ids, 9]),
        )
        header = (
            choice_or_null([random_status()]),
            choice_or_null([random_channel()]),
            choice_or_null([choice(DAYS)]),
            choice_or_null([choice(DAYS)]),
        )
        line_item = (
            choice_or_null([1, 2, 0, -1]),
            choice_or_null(PRICES),
            choice_or_null(DISCOUNTS),
        )
        received_at = choice(RECENT_TIMESTAMPS)
        return (
            *ids,
            *foreign_keys,
            *header,
            *line_item,
            min(choice(PAST_TIMESTAMPS[-2:] + RECENT_TIMESTAMPS), received_at),
            received_at,
        )

    def make_page_view(view_id):
        viewed_at = choice(PAST_TIMESTAMPS) - choice(
            [timedelta(0), timedelta(days=7), timedelta(days=6, hours=23)]
        )
        delay = timedelta(seconds=choice([0, 3600, 3600.000001, -5, 900_000]))
        login_email = choice_or_null(
            [*EMAILS, "c1@x.test", " C1@x.test", "c2@x.test", "nobody@x.test"]
        )
        cart = ",".join(rng.choices([*SKUS, "\tD"], k=rng.randrange(5)))
        offers = [choice_or_null(SKUS) for _ in range(3)]
        return (
            view_id,
            viewed_at,
            viewed_at + delay,
            login_email,
            choice_or_null(SKUS),
            choice_or_null([cart]),
            *offers,
            None,
        )

    extract_times = [
        PAST_TIMESTAMPS[1],
        PAST_TIMESTAMPS[3],
        PAST_TIMESTAMPS[4],
        PAST_TIMESTAMPS[7],
        RECENT_TIMESTAMPS[0],
    ]
    return {
        "customers": [
            (
                c,
                *make_customer_attributes(c),
                PAST_TIMESTAMPS[0],
                choice(PAST_TIMESTAMPS),
            )
            for c in customer_ids[:-2] + [2**40]
        ],
        "customer_extracts": [
            (
                c,
                *make_customer_attributes(c),
                PAST_TIMESTAMPS[0],
                choice(PAST_TIMESTAMPS),
                extracted_at,
            )
            for extracted_at in extract_times
            for c in rng.sample(customer_ids, 7)
        ],
        "products": [
            (
                p,
                sku,
                choice(EDGE_CASE_STRINGS),
                choice(["Toys", "toys", "Unknown", ""]),
                choice_or_null(["", "Uncategorized"]),
            )
            + (
                choice(PRICES),
                choice(PRICES),
                p > 2,
                PAST_TIMESTAMPS[0],
                choice(PAST_TIMESTAMPS),
            )
            for p, sku in zip(product_ids, rng.sample(SKUS, len(SKUS)), strict=True)
        ],
        "employees": [
            (
                e,
                choice(EDGE_CASE_STRINGS),
                choice(EDGE_CASE_STRINGS),
                "",
                choice(["EMEA", "emea "]),
            )
            for e in employee_ids
        ],
        "order_headers": [
            (
                o,
                random_customer_id(),
                choice_or_null([*employee_ids, 9]),
                random_status(),
                choice(DAYS),
                choice_or_null([choice(DAYS)]),
            )
            + (random_channel(), choice(PAST_TIMESTAMPS), choice(PAST_TIMESTAMPS))
            for o in order_ids
        ],
        "order_items": [
            (
                i,
                choice([3] * 20 + order_ids + [404]),
                choice([*product_ids, 9]),
                choice([1, 1, 3, 0, -2]),
            )
            + (choice(PRICES), choice(DISCOUNTS))
            for i in range(150)
        ],
        "payments": [
            (
                p,
                choice([3] * 9 + order_ids + [70]),
                choice(["paypal", "cash"]),
                choice(PRICES),
            )
            + (choice(PAST_TIMESTAMPS + RECENT_TIMESTAMPS[:1]),)
            for p in range(70)
        ],
        "customer_address_history": [
            (
                h,
                choice([-4, -4, 1, 1, 1, 2, 3, 405]),
                choice_or_null(["", "Lisbon"]),
                choice_or_null(["Peru"]),
            )
            + (
                choice(SEGMENTS),
                choice(PAST_TIMESTAMPS[1:]),
                choice_or_null(PAST_TIMESTAMPS),
            )
            for h in rng.sample(range(1000), 45)
        ],
        "region_country_map": [
            ("Peru", "LATAM"),
            ("Peru", "AMER"),
            ("Peru", None),
            ("Chad", None),
            (None, "EMEA"),
            (None, None),
            ("", ""),
            ("Upper, Lower", ' "two"\nlines '),
        ],
        "customer_change_log": with_duplicates(
            [make_customer_change(s) for s in rng.sample(range(1000), 70)]
        ),
        "order_feed": with_duplicates([make_order_event(e) for e in range(250)]),
        "page_views": with_duplicates([make_page_view(v) for v in range(250)]),
    }
