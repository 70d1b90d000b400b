"""Small, fully synthetic input tables that consist mostly of edge cases.

They cover nulls in every nullable column, duplicate rows, a skewed key with a third of the rows,
misspelled and multi-line strings, timestamps on and just before bucket boundaries, and rows that
arrive days late or before their event time.
"""

import math
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from metricmill.plans.defaults import NOW
from metricmill.plans.ingest.layouts import LAYOUTS, ExportLayout

MICROSECOND = timedelta(microseconds=1)
EDGE_CASE_STRINGS = [
    "",
    " ",
    'say "a;b,c"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "é😀",
    "#x",
    None,
]
FIELD_VALUES_BY_TYPE = {
    "int": ["1", "0.0", "-0", "", "2147483648", "1.5", "+1", " 1"],
    "bigint": [
        "12",
        "12.0",
        "-007",
        "",
        "9223372036854775808",
        "12.00",
        "1e3",
        "١٢",
        "7\n",
    ],
    "double": ["5", "-2.50", "0.1", "", "NaN", ".5", "5.", "1e3", "1d"],
    "decimal(18,2)": [
        "19.99",
        "-3",
        "9999999999999999.9",
        "",
        "1.005",
        "10000000000000000",
        "1.",
    ],
    "timestamp_ntz": [
        "2024-03-10 02:30:00",
        "2024-02-29 23:59:59",
        "1582-10-10 00:00:00",
        "",
        "2023-02-29 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 23:59:60",
        "2024-03-01T10:00:00",
        "2024-3-1 10:00:00",
    ],
    "string": ["plain", " padded ", 'a;b,"c"', "", '"', "Ж😀", "back\\", "x" * 6000],
}


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    tables = {
        "feed_actions": [_random_event(rng) for _ in range(1500)],
        "message_actions": [_random_event(rng) for _ in range(1500)],
        "invoices": [_random_invoice(rng) for _ in range(300)],
    }
    for arm in ("a1", "a2", "b"):
        tables[f"users_{arm}"] = [_random_profile(rng) for _ in range(200)]
        tables[f"transactions_{arm}"] = [_random_transaction(rng) for _ in range(200)]
    with_duplicates = {
        name: rows + rng.sample(rows, len(rows) // 10) for name, rows in tables.items()
    }
    return with_duplicates | {
        "country_regions": [("Canada", "NA"), ("France", "EU"), ("Chile", "other")],
        "customer": [
            (key, rng.choice(["AUTO", "auto", "", None])) for key in range(40)
        ],
        "orders": [_random_order(rng, key) for key in range(200)],
        "export_lines": _random_export_lines(rng),
    }


def _random_skewed_key(rng: Random, cardinality: int) -> int:
    return (
        0
        if rng.random() < 1 / 3
        else rng.randrange(-cardinality // 2, cardinality // 2) * 2**40
    )


def _weighted_choice(rng: Random, common_values: list, edge_cases: list) -> object:
    return rng.choice(common_values if rng.random() < 0.85 else edge_cases)


def _random_timestamp(rng: Random, days: int) -> datetime:
    bucket_start = NOW.replace(minute=0) - timedelta(minutes=15) * rng.randrange(
        -2, days * 96
    )
    return bucket_start + rng.choice(
        [0 * MICROSECOND, -MICROSECOND, timedelta(seconds=rng.randrange(900))]
    )


def _random_event(rng: Random) -> dict:
    event_time = _random_timestamp(rng, days=rng.choice([1, 1, 3, 10, 200]))
    delay = timedelta(
        minutes=_weighted_choice(rng, [0, 0, 1], [-20, 10, 15, 25, 90, 3000, 6000])
    )
    return {
        "user_id": _weighted_choice(rng, [_random_skewed_key(rng, 120)], [None]),
        "post_id": _weighted_choice(rng, [_random_skewed_key(rng, 300)], [None]),
        "action": _weighted_choice(
            rng, ["view", "view", "like"], ["View", "like ", *EDGE_CASE_STRINGS]
        ),
        "event_time": event_time,
        "os": _weighted_choice(
            rng, ["iOS", "Android"], ["ios", "Android ", *EDGE_CASE_STRINGS]
        ),
        "source": _weighted_choice(
            rng, ["ads", "organic"], [" ads", "y" * 40_000, *EDGE_CASE_STRINGS]
        ),
        "received_at": event_time + delay,
    }


def _random_invoice(rng: Random) -> tuple:
    code = _weighted_choice(
        rng, [f"00{_random_skewed_key(rng, 60)}"], ["0", "000 ", *EDGE_CASE_STRINGS]
    )
    cents = _weighted_choice(rng, [rng.randrange(-500, 9000), 1999], [0, 10**14, None])
    invoice_date = _random_timestamp(rng, days=40) - timedelta(
        days=rng.choice([0, 0, 120])
    )
    amount = None if cents is None else Decimal(cents) / 100
    return f"S{rng.randrange(200)}", code, invoice_date, amount


def _random_order(rng: Random, order_key: int) -> tuple:
    price = _weighted_choice(
        rng, [rng.randrange(10**6) / 1000], [math.nan, -math.inf, -0.125, None]
    )
    customer_key = _weighted_choice(rng, [rng.randrange(45)], [None])
    return (
        order_key,
        customer_key,
        price,
        _weighted_choice(rng, [_random_timestamp(rng, days=60)], [None]),
    )


def _random_country(rng: Random) -> str | None:
    return _weighted_choice(
        rng,
        ["Canada", "Canada", "France", "Chile"],
        ["france", "NA", *EDGE_CASE_STRINGS],
    )


def _random_profile(rng: Random) -> dict:
    uid = (
        _random_skewed_key(rng, 400)
        if rng.random() < 0.2
        else rng.randrange(1, 200) * 2**40
    )
    revenue_outliers = [200_001, 900_000] if uid else []
    return {
        "uid": uid,
        "country": _random_country(rng),
        "visit_days": _weighted_choice(rng, ["1,2,3"], EDGE_CASE_STRINGS),
        "coins": rng.choice([None, math.nan, 0.0, 5.0, 12.5]),
        "was_premium": rng.choice([None, 0, 1]),
        "is_premium": rng.choice([None, 0, 1, 1, 2]),
        "total_revenue": _weighted_choice(
            rng,
            [0, 999, rng.randrange(1, 9000)],
            [None, -50, 200_000, *revenue_outliers],
        ),
    }


def _random_transaction(rng: Random) -> dict:
    row = {
        "uid": _random_skewed_key(rng, 400),
        "country": _random_country(rng),
        "joined_at": _random_timestamp(rng, days=60),
        "paid_at": rng.choice([NOW, _random_timestamp(rng, days=30)]),
        "revenue": rng.choice([999, rng.randrange(-2000, 9000)]),
        "payment_id": rng.randrange(500),
        "from_page": _weighted_choice(rng, ["offer"], EDGE_CASE_STRINGS),
        "product_type": _weighted_choice(
            rng, ["premium_no_trial", "coins"], ["Coins", "gift_box", ""]
        ),
    }
    return _weighted_choice(rng, [row], [{}, row | {rng.choice(list(row)): None}])


def _random_export_line(rng: Random, layout: ExportLayout) -> str | None:
    def random_field(choices: list[str]) -> str:
        text = rng.choice(choices[:3] if rng.random() < 0.8 else choices)
        skip_quoting = (
            layout.separator not in text and '"' not in text and rng.random() < 0.8
        )
        return text if skip_quoting else '"' + text.replace('"', '""') + '"'

    fields = [
        random_field(FIELD_VALUES_BY_TYPE[column.dataType.simpleString()])
        for column in layout.schema
    ]
    line = layout.separator.join(fields)
    separator = layout.separator
    malformed_lines = [
        None,
        "",
        line + separator,
        line[:9],
        '"' + line,
        line + '"',
        f'"a"b{line}',
    ]
    return _weighted_choice(
        rng, [line], [*malformed_lines, separator * (len(fields) - 1)]
    )


def _random_export_lines(rng: Random) -> list[tuple]:
    rows = []
    for layout in LAYOUTS:
        header = layout.separator.join(layout.schema.names)
        invalid_headers = [None, "", 'a"b', f'"x;y"{layout.separator}', "single"]
        for dataset in layout.datasets:
            for file_index, num_rows in enumerate([150, 3, 2, 2, 1, 0]):
                lines = [header if file_index != 3 else rng.choice(invalid_headers)]
                lines += [_random_export_line(rng, layout) for _ in range(num_rows)]
                file_name = f"{dataset}-{file_index}.csv"
                rows += [
                    (dataset, file_name, line_no, line)
                    for line_no, line in enumerate(lines, start=1)
                ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]
