"""Builders for test input tables. All names, amounts and malformed records are synthetic."""

import calendar
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillcast.sources.raw_files import HEADER_NAMES
from tillcast.sources.tables import TABLE_COLUMNS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

PRICES = {"Bookcases": 120, "Chairs": 90, "Furnishings": 25, "Tables": 200}
EDGE_CASE_CATEGORIES = [
    "chairs",
    "Chairs ",
    "",
    "Étagères",
    "Étagères",
    "a.b`c",
    "sales",
    None,
]
EDGE_CASE_STATES = [
    "Île, Outer",
    ' say "hi" ',
    "NA",
    "back\\slash",
    "two\nlines",
    "#1",
    "",
    "Łódź",
    "😀",
    "～",
    None,
]
INVALID_DATES = [
    None,
    "",
    "tbd",
    "2/30/2021",
    "0/0/0000",
    "3/4/21",
    "2021-03-04",
    " 1/2/2020",
    "1/2/2020\n",
    "13/1/2020",
]
CSV_HEADER = ",".join(HEADER_NAMES.values())


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all six tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, columns in TABLE_COLUMNS.items():
        schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(table_name, []), schema),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_decimal(amount: float) -> Decimal:
    return Decimal(f"{amount:.4f}")


def nth_month_end(index: int) -> date:
    """Return the last day of the month ``index`` months after January 2019."""
    year, month = 2019 + index // 12, index % 12 + 1
    return date(year, month, calendar.monthrange(year, month)[1])


def make_order_line(row_id: int, month: int, sales: float | None, **fields) -> dict:
    """Build an order line dated ``nth_month_end(month)``."""
    order_date = nth_month_end(month)
    defaults = {
        "postal_code": 1,
        "state": "Aval",
        "product_id": "P1",
        "sub_category": "Chairs",
        "quantity": 1,
    }
    amount = None if sales is None else to_decimal(sales)
    return {
        "row_id": row_id,
        "order_date": f"{order_date.month}/{order_date.day}/{order_date.year}",
        "sales": amount,
        **defaults,
        **fields,
    }


def make_linear_sales_lines(
    postal_codes: range, n_months: int, seed: int = 1
) -> list[dict]:
    """Build order lines whose monthly sales are exactly linear in the quantities. Each postal code has its own state."""
    rng, lines = random.Random(seed), []
    for postal_code in postal_codes:
        for month in range(n_months):
            for category, price in PRICES.items():
                quantity = rng.randint(1, 10 * postal_code)
                dimensions = {
                    "postal_code": postal_code,
                    "state": f"State {postal_code}",
                    "sub_category": category,
                }
                lines.append(
                    make_order_line(
                        len(lines),
                        month,
                        price * quantity,
                        quantity=quantity,
                        **dimensions,
                    )
                )
    return lines


def make_ledger(sales_by_store: dict[int, list[float | None]]) -> list[dict]:
    """Build one ledger entry per store and month, starting in January 2019."""
    records = [
        (store_id, month, value)
        for store_id, values in sales_by_store.items()
        for month, value in enumerate(values)
    ]
    return [
        {
            "entry_id": entry_id,
            "store_id": store_id,
            "month_end": nth_month_end(month),
            "sales": None if value is None else to_decimal(value),
            "posted_at": datetime(2030, 1, 1) - timedelta(hours=entry_id * 37 % 1000),
        }
        for entry_id, (store_id, month, value) in enumerate(records)
    ]


def make_csv_record(**fields: str) -> str:
    """Build a CSV record in the default column order. The caller is responsible for quoting fields."""
    defaults = {
        "row_id": "1",
        "order_date": "1/15/2020",
        "sub_category": "Chairs",
        "sales": "10.5",
        "quantity": "2",
    }
    return ",".join({**defaults, **fields}.get(name, "") for name in HEADER_NAMES)


def export_files(file_contents: dict[str, str]) -> list[dict]:
    return [
        {
            "file_name": name,
            "exported_at": datetime(2024, 1, 1) + timedelta(day_offset),
            "content": text.encode("latin-1"),
        }
        for day_offset, (name, text) in enumerate(file_contents.items())
    ]


def _random_order_line(rng: random.Random, row_id: int) -> dict:
    def maybe_edge_case(value, edge_cases):
        return value if rng.random() < 0.88 else rng.choice(edge_cases)

    category = rng.choice(list(PRICES))
    quantity = rng.randint(1, 6)
    order_date = date(2019, 1, 1) + timedelta(days=rng.randrange(1900))
    formatted_date = rng.choice(
        [
            f"{order_date.month}/{order_date.day}/{order_date.year}",
            f"{order_date:%m/%d/%Y}",
        ]
    )
    sales = (
        PRICES[category] * quantity * rng.choice([1, 0.9, 0.8]) + rng.randrange(4) / 100
    )
    return {
        "row_id": row_id,
        "order_id": f"O{row_id // 3}",
        "order_date": maybe_edge_case(formatted_date, INVALID_DATES),
        "ship_mode": maybe_edge_case(rng.choice(["Ground", "Express"]), [None, ""]),
        "customer_name": maybe_edge_case(f"Buyer {rng.randrange(400)}", [None]),
        "segment": maybe_edge_case("Household", ["Studio", None]),
        "country": "Ostland",
        "state": maybe_edge_case(
            f"State {int(rng.expovariate(0.2))}", EDGE_CASE_STATES
        ),
        "postal_code": maybe_edge_case(
            rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, 6]), [None, 7, 8, 9, -1]
        ),
        "region": "North",
        "product_id": maybe_edge_case(
            f"P{int(rng.expovariate(0.15))}", [None, "", "p1"]
        ),
        "sub_category": maybe_edge_case(category, EDGE_CASE_CATEGORIES),
        "product_name": maybe_edge_case(
            f"Item {int(rng.expovariate(0.02))}", [None, "", "😀", "～", "é" * 3500]
        ),
        "sales": maybe_edge_case(
            to_decimal(sales),
            [None, to_decimal(0), to_decimal(-sales), to_decimal(sales * 40)],
        ),
        "quantity": maybe_edge_case(quantity, [None, 0, -quantity]),
        "discount": maybe_edge_case(rng.choice([0.0, 0.1, 0.2]), [None, -0.0, 1.0]),
        "profit": maybe_edge_case(
            round(sales * rng.uniform(-0.2, 0.4), 2),
            [None, math.nan, math.inf, -math.inf],
        ),
    }


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    lines = [_random_order_line(rng, 3 * i) for i in range(1600)]

    def add_series(postal_code, amounts, category="Chairs", **fields):
        for month, amount in enumerate(amounts):
            dimensions = {
                "postal_code": postal_code,
                "product_id": f"only in {postal_code}",
                "sub_category": category,
            }
            lines.append(
                make_order_line(
                    10_000 + len(lines),
                    month,
                    amount,
                    **{"quantity": month + 1, **dimensions, **fields},
                )
            )

    add_series(20, [0.1] * 30, state="Flat")
    add_series(21, [None] * 9, state="No amounts")
    add_series(22, [5], "Single", state="Tie b")
    add_series(23, [1, 9], state="Tie a")
    add_series(23, [2.1, 2.1, 7.9, 7.9], "Tables", state="Tie c")
    add_series(24, [3, 6, 9, 12], segment="Line")
    add_series(25, [4] * 10, None)
    add_series(26, [100, 100.0001, 50_000, 50_000])
    add_series(26, [1, 2], "Tables")
    add_series(27, [0.1, 0.2, -0.3] + [0] * 9 + [5] * 20)
    add_series(28, [7.77] * 3, "Constant", ship_mode="Constant")
    duplicate_line = make_order_line(
        99_999,
        14,
        19.99,
        ship_mode="Ground",
        product_name="Item 1",
        discount=0.0,
        profit=2.5,
    )
    lines += rng.sample(lines, 20) + [duplicate_line] * (len(lines) // 2)
    rng.shuffle(lines)
    return lines


def _make_edge_case_changes(rng: random.Random, lines: list[dict]) -> list[dict]:
    def make_change(change_id, row_id, is_deleted, changed_at):
        delay = rng.choice(
            [-0.5, 0, 59.9, 86_400, 86_400.000001, 40 * 86_400, 400 * 86_400]
        )
        timestamps = {
            "changed_at": changed_at,
            "received_at": changed_at + timedelta(seconds=delay),
        }
        payload = {"row_id": row_id} if is_deleted else _random_order_line(rng, row_id)
        return {
            "change_id": change_id,
            "is_deleted": is_deleted,
            **timestamps,
            **payload,
        }

    def random_timestamp():
        return datetime(2021, 3, 1) + timedelta(hours=12 * rng.randrange(60))

    target_ids = [
        rng.choice([3, rng.randrange(900), rng.randrange(900)]) for _ in range(600)
    ]
    changes = [
        make_change(i, row_id, rng.random() < 0.3, random_timestamp())
        for i, row_id in enumerate(target_ids)
    ]
    deleted_ids = [
        row["row_id"]
        for row in lines
        if row["postal_code"] == 20 and row["quantity"] % 5
    ] + [99_999]
    changes += [
        make_change(1000 + i, row_id, True, random_timestamp())
        for i, row_id in enumerate(deleted_ids)
    ]
    return changes + rng.sample(changes, 40)


def _make_edge_case_ledger(rng: random.Random) -> list[dict]:
    def seasonal_component(month):
        return 400 * math.sin(month * math.pi / 6)

    entries = make_ledger(
        {
            1: [
                2000 + 8 * month + seasonal_component(month) + rng.gauss(0, 40)
                for month in range(84)
            ],
            2: [0.1] * 50,
            3: [7.0],
            4: [1.0, 3.0],
            5: [100.1 + 0.3 * month for month in range(60)],
            6: [month * month / 10 for month in range(60)],
            7: [1000 + seasonal_component(month % 12) for month in range(72)],
            8: [rng.choice([0, 0, 0, None, 500, -20]) for _ in range(70)],
            9: [None] * 40,
            10: [1e9 + rng.gauss(0, 1) for _ in range(48)],
            11: [0] * 59 + [900],
            12: [rng.gauss(50, 20) for _ in range(24)],
        }
    )
    entries_with_gaps = [
        entry for entry in entries if entry["store_id"] != 8 or rng.random() < 0.6
    ]
    adjustments = [
        {
            **entry,
            "entry_id": -1 - i,
            "month_end": entry["month_end"].replace(day=9),
            "sales": to_decimal(-30),
        }
        for i, entry in enumerate(entries[:84:9])
    ]
    return entries_with_gaps + adjustments


def _make_edge_case_forecasts(rng: random.Random) -> list[dict]:
    def random_prediction():
        return (
            rng.uniform(-100, 3000)
            if rng.random() < 0.85
            else rng.choice([None, math.nan, math.inf, 0.0])
        )

    records = [
        (
            rng.choice([1, 1, 2, 7, 404]),
            rng.choice(["plan", "Plan", 'é "q"', ""]),
            rng.randrange(24),
            random_prediction(),
        )
        for _ in range(700)
    ]
    records += [
        (27, model_name, month, 1.0)
        for model_name in ("twin a", "twin b")
        for month in range(12)
    ]
    records += [(20, "alone", month, 0.7) for month in range(5)]
    return [
        {
            "forecast_id": i * 7919 % 10_007,
            "postal_code": postal_code,
            "model_name": model_name,
            "fold": 1 + month // 6 + (i % 11 == 0 and postal_code == 1),
            "month_end": nth_month_end(month)
            - timedelta(days=3 * (i % 13 == 0 and postal_code == 2)),
            "predicted": predicted,
            "issued_at": datetime(2019, rng.randint(1, 3), 28, 23, 59),
        }
        for i, (postal_code, model_name, month, predicted) in enumerate(records)
    ]


def _make_edge_case_exports(rng: random.Random) -> list[dict]:
    def make_history_records(n_months):
        lines = make_linear_sales_lines(range(1, 2), n_months, rng.random())
        return [
            make_csv_record(**{name: str(value) for name, value in row.items()})
            for row in lines
        ]

    edge_case_records = [
        make_csv_record(
            product_name='"Café, 36"" wide"',
            state=" Île ",
            city='"NA"',
            region="N/A",
            segment="na",
        ),
        make_csv_record(
            product_name='"' + 'long ""name"", ' * 2000 + '"',
            profit="NaN",
            discount='"0.25"',
        ),
        make_csv_record(
            product_name='""""',
            city='""',
            country="a\x85b\x0bc\rd",
            state='x"y"z',
            ship_date="2/30/2020",
        ),
        make_csv_record(sub_category="NULL", order_date="12/31/2018"),
        make_csv_record(
            sales="", quantity="NA", postal_code="-007", order_date='"02/29/2020"'
        ),
        *(
            make_csv_record(sales=text)
            for text in [
                "1e3",
                "+1",
                " 1",
                "1.",
                ".5",
                "ten",
                "9" * 15,
                "9" * 14,
                "-0.00005",
            ]
        ),
        *(make_csv_record(quantity=text) for text in ["1.0", "9" * 19, "²"]),
        *(
            make_csv_record(order_date=text)
            for text in [
                "",
                "NA",
                "tbd",
                "2/29/2021",
                "1/2/20",
                "1/2/2020 ",
                "1/1/0000",
            ]
        ),
        make_csv_record(profit="9" * 400),
        make_csv_record(product_name='"cut off'),
        make_csv_record(product_name='"closed"early'),
        make_csv_record(product_name='36" wide'),
        make_csv_record(profit='"'),
        make_csv_record() + ",extra",
        make_csv_record()[:-1],
        CSV_HEADER,
        "",
        " ",
    ]

    def reverse_columns(text):
        return ",".join(["note", *reversed(text.split(","))])

    return export_files(
        {
            "history.csv": "\r\n".join([CSV_HEADER, *make_history_records(70)])
            + "\r\n",
            "odd.csv": "\n".join([CSV_HEADER, *edge_case_records, make_csv_record()]),
            "reordered.csv": "\n".join(
                map(
                    reverse_columns,
                    [CSV_HEADER.replace("City", '"City"'), *make_history_records(9)],
                )
            ),
            "lacking.csv": "\n".join(
                [
                    CSV_HEADER.replace("Sales", "sales").replace(",City", ", City"),
                    make_csv_record(),
                ]
            ),
            "doubled.csv": "\n".join([CSV_HEADER + ",Sales", make_csv_record() + ",1"]),
            "headless.csv": "\n".join(make_history_records(1)),
            "blank first line.csv": "\n".join(["", CSV_HEADER, make_csv_record()]),
            "header only.csv": CSV_HEADER + "\r\n",
            "empty.csv": "",
            "noise.bin": "".join(chr(rng.randrange(256)) for _ in range(3000)),
        }
    )


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build small edge-case tables: nulls, NaNs, unusual strings, ties, gaps, constants and skew (one order line is a third of the rows)."""
    rng = random.Random(7)
    lines = _make_edge_case_lines(rng)
    settings_json = '{"n_estimators": 4, "learning_rate": 0.5, "max_depth": 2, "random_state": -1, "result_graphname": "a.png"}'
    return {
        "order_lines": lines,
        "order_line_changes": _make_edge_case_changes(rng, lines),
        "store_ledger": _make_edge_case_ledger(rng),
        "forecast_log": _make_edge_case_forecasts(rng),
        "export_files": _make_edge_case_exports(rng),
        "model_settings": [
            {"settings_name": name, "body": text}
            for name, text in [
                ("default", settings_json),
                ("Twin", settings_json),
                ("list", "[]"),
            ]
        ],
    }


def make_null_tables() -> dict[str, list[dict]]:
    """Build one row per table, with every nullable column set to null."""
    timestamp = datetime(2024, 1, 1)
    month_end = nth_month_end(0)
    change = {
        "change_id": 1,
        "changed_at": timestamp,
        "received_at": timestamp,
        "is_deleted": False,
        "row_id": 2,
    }
    forecast = {"postal_code": 1, "model_name": "", "fold": 0, "month_end": month_end}
    return {
        "order_lines": [{"row_id": 1}],
        "order_line_changes": [change],
        "store_ledger": make_ledger({1: [None]}),
        "forecast_log": [{"forecast_id": 1, **forecast, "issued_at": timestamp}],
        "export_files": export_files({"": ""}),
        "model_settings": [{"settings_name": "", "body": ""}],
    }
