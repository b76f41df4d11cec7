"""Small test datasets covering the edge cases that the schemas allow. All text values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.schema import FIELDS, HEADERS, SEGMENTS, TEXT_FIELDS

_AMOUNT = pa.decimal128(18, 4)
_TIME = pa.timestamp("us")
_TEXT = dict.fromkeys(FIELDS, pa.string())
_NUMBERS = {
    "row_id": pa.int64(),
    "sales": _AMOUNT,
    "quantity": pa.int32(),
    "discount": pa.decimal128(9, 6),
    "profit": _AMOUNT,
}

SCHEMAS = {
    "sales_history": _TEXT
    | _NUMBERS
    | {"order_date": pa.date32(), "ship_date": pa.date32()},
    "sales_export": {"record_no": pa.int64(), "landed_at": _TIME} | _TEXT,
    "sales_feed": {"feed_seq": pa.int64(), "sent_at": _TIME, "arrived_at": _TIME}
    | _TEXT
    | _NUMBERS,
    "branch_csv": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line_text": pa.string(),
    },
    "customer_profiles": dict.fromkeys(
        ("customer_id", "customer_name", "tier"), pa.string()
    )
    | {
        "age": pa.int32(),
        "gender": pa.string(),
        "newsletter": pa.bool_(),
        "voucher": pa.bool_(),
    },
    "dashboard_views": {"view_id": pa.int64()}
    | dict.fromkeys(("category", "region", "segment", "order_month"), pa.string()),
}

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "  a ",
        "A",
        "a",
        "\u00e9",
        "e\u0301",
        "\uff5e",
        "\U0001f600",
        "null",
        "#x",
        "\ufeffx",
        "x" * 5000,
    ),
    *(
        '24", oak',
        '"',
        '""',
        "a,b",
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf\r",
        "tab\t",
        "nul\0",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        "+5",
        "-.5",
        "5.",
        ".",
        "-",
        " 7 ",
        "7\n",
        "\t7",
        "1 2",
        "1e2",
        "1.5E-1",
        "1e",
        "e1",
        "NaN",
        "Infinity",
    ),
    *(
        "0.00005",
        "-0.00005",
        "2.99999",
        "99999999999999.99995",
        "2147483648",
        "9223372036854775808",
        "0x1F",
        "1d",
    ),
    *(
        "1_000",
        "\u0663",
        "($1,200.50)",
        "(-3)",
        "()",
        "$-",
        "12.5 %",
        "%",
        "0.2",
        "120%",
        "-5%",
        "100000%",
    ),
]
EDGE_CASE_DATES = [
    *(
        "",
        "2/30/2024",
        "2/29/2024",
        "13/1/2024",
        "0/1/2024",
        "1/1/24",
        " 1/1/2024",
        "1/1/2024\n",
        "001/1/2024",
    ),
    *(
        "10/10/1582",
        "1/1/0000",
        "2024-02-30",
        "2024-2-3",
        "2024-02-03T00:00",
        "1-jan-69",
        "31-DEC-68",
        "29-Feb-23",
    ),
    *("1-June-24", "1-Xyz-24", "2023-12-31", "\u0661/1/2024"),
]


class _RowGenerator:
    """Generates mostly typical values, with skewed customer keys, many ties, and a fraction of edge cases."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def sometimes(
        self, default: object, edge_cases: list, probability: float = 0.2
    ) -> object:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def text(self, name: str, nullable: bool = True) -> str | None:
        cardinalities = {
            "order_id": 120,
            "customer_id": 40,
            "product_id": 60,
            "product_name": 400,
        }
        value = f"{name}-{int(cardinalities.get(name, 2) * self.random.random() ** 2)}"
        value = self.random.choice(SEGMENTS) if name == "segment" else value
        return self.sometimes(
            value,
            EDGE_CASE_STRINGS + [" consumer ", "HOME OFFICE"] + [None] * 8 * nullable,
            0.15,
        )

    def day(self) -> date:
        return date(2024, 11, 30) + timedelta(
            self.sometimes(self.random.randint(-45, 230), [-700, -365, 900], 0.03)
        )

    def moment(self) -> datetime:
        # Span the spring DST transition, in one-minute steps so that some gaps are exactly two minutes.
        offset = timedelta(
            seconds=60 * self.random.randint(0, 400),
            microseconds=self.sometimes(0, [1, -1, 500]),
        )
        return datetime(2025, 3, 8, 22) + offset

    def line(self) -> dict:
        sales = (
            Decimal(
                self.sometimes(
                    self.random.randint(1, 40) * 25, [0, -150, 9_999_999], 0.1
                )
            )
            / 2
        )
        values = {
            "row_id": self.random.randint(-2, 150),
            "ship_date": self.day(),
            "sales": sales,
            "quantity": self.random.randint(-1, 9),
            "discount": Decimal(self.random.randint(-1, 12)) / 20,
            "profit": sales / 8 - self.random.randint(0, 30),
        }
        strings = {
            name: self.text(name, nullable=not name.endswith("_id"))
            for name in TEXT_FIELDS
        }
        return (
            strings
            | {"order_date": self.day()}
            | {k: self.sometimes(v, [None], 0.06) for k, v in values.items()}
        )

    def sent_line(self) -> dict:
        return self.line() | {
            name: self.text(name) for name in ("order_id", "customer_id", "product_id")
        }

    def record(self) -> dict:
        day = self.day()
        amount = self.random.randint(0, 500_000) / 100
        numbers = {
            "row_id": str(self.random.randint(1, 99)),
            "sales": f"${amount:,.2f}",
            "quantity": str(self.random.randint(1, 9)),
            "discount": f"{self.random.randint(0, 8) * 5}%",
            "profit": self.random.choice(["${:.2f}", "(${:.2f})"]).format(
                amount * self.random.random()
            ),
        }
        dates = {
            "order_date": f"{day.month}/{day.day:02}/{day.year}",
            "ship_date": f"{self.day():%d-%b-%y}",
        }
        return (
            self.sent_line()
            | {
                name: self.sometimes(text, [*EDGE_CASE_NUMBERS, None])
                for name, text in numbers.items()
            }
            | {
                name: self.sometimes(text, [*EDGE_CASE_DATES, None])
                for name, text in dates.items()
            }
        )

    def feed_row(self) -> dict:
        dates = {
            name: self.sometimes(str(self.day()), [*EDGE_CASE_DATES, None])
            for name in ("order_date", "ship_date")
        }
        sender = {
            "row_id": self.random.choice([1, 1, 2, 3, None]),
            "sent_at": self.sometimes(self.moment(), [None]),
        }
        return self.sent_line() | dates | sender

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 2)
        )
        return self.random.sample(rows, len(rows))

    def csv_line(self, fields: list[str | None]) -> str:
        def format_field(text: str) -> str:
            needs_quotes = '"' in text or "," in text or self.random.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        return ",".join(format_field(text or "") for text in fields)

    def branch_lines(self) -> list[dict]:
        columns = list(HEADERS.values())
        layouts = [
            columns,
            columns[::-1],
            [name.upper() for name in columns[:-2]],
            [*columns, "SALES", "", "Net Profit"],
        ]
        headers = [self.csv_line(names) for names in layouts] + [
            "\ufeff" + self.csv_line(columns),
            None,
            "",
            "\ufeff",
        ]
        headers += [
            'Sales,"Profit',
            'Sale,Net Sales,"Profit, net",Qty,t,D\u0130SCOUNT, Quantity',
            "Profit",
        ]
        lines = [("header-only.csv", headers[0])]
        for file_idx, header in enumerate(headers):
            names = (
                FIELDS[::-1]
                if file_idx == 1
                else FIELDS[:-2] if file_idx == 2 else FIELDS
            )
            lines.append((f"{file_idx}.csv", header))
            for _ in range(40):
                record = self.record()
                text = self.csv_line(
                    [record[name] for name in names]
                    + ["1e3", "2024-01-31", "-07"] * (file_idx == 3)
                )
                malformed_lines = [
                    None,
                    "",
                    header,
                    text[:70],
                    text + ",x",
                    text + '"',
                    'a"b,' + text,
                    '""',
                    "3000000000",
                ]
                lines.append(
                    (f"{file_idx}.csv", self.sometimes(text, malformed_lines, 0.3))
                )
        return [
            {"line_id": 3 * n - 50, "file_name": name, "line_text": text}
            for n, (name, text) in enumerate(lines)
        ]

    def profile(self, customer_id: str) -> dict:
        return {
            "customer_id": customer_id,
            "customer_name": self.random.choice(["A Name", "", " ", None]),
            "tier": self.random.choice(["VIP", "Regular", "vip", "", None]),
            "age": self.random.choice([-1, -10, 0, 9, 35, 2**31 - 1, -(2**31), None]),
            "gender": self.text("gender"),
            "newsletter": self.random.choice([True, False, None]),
            "voucher": self.random.choice([True, False, None]),
        }

    def view(self, view_id: int) -> dict:
        filters = {name: self.text(name) for name in ("category", "region", "segment")}
        filters["order_month"] = self.sometimes(
            f"{self.day():%Y-%m}", ["2024-13", "2025-1", " "]
        )
        return {"view_id": view_id} | {
            name: self.sometimes(value, ["", None], 0.65)
            for name, value in filters.items()
        }


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    records = generator.with_copies([generator.record() for _ in range(500)])
    feed = generator.with_copies([generator.feed_row() for _ in range(500)])
    return {
        "sales_history": generator.with_copies([generator.line() for _ in range(600)]),
        "sales_export": [
            row | {"record_no": 7 * n - 99, "landed_at": generator.moment()}
            for n, row in enumerate(records)
        ],
        "sales_feed": [
            row | {"feed_seq": 2**62 + n, "arrived_at": generator.moment()}
            for n, row in enumerate(feed)
        ],
        "branch_csv": generator.branch_lines(),
        "customer_profiles": [
            generator.profile(key)
            for key in EDGE_CASE_STRINGS + [f"customer_id-{n}" for n in range(1, 60)]
        ],
        "dashboard_views": [generator.view(view_id) for view_id in range(40)],
    }


def write_datasets(folder: Path, **rows: list[dict]) -> str:
    """Write each dataset to ``folder`` as Parquet. Omitted datasets are empty, and missing values are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), pa.schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)
