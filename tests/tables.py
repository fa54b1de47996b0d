"""Raw input tables for tests. All rows are synthetic, including the corrupt ones."""

import json
import math
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.sources.schemas import RAW_SCHEMAS

HEADER = "loc_num,month,days,open_date,inflation_factor_ending"

# Covers both sides of the report day and the price change window, a leap day, and month ends.
FORECAST_DATES = [
    date(2024, 2, 29),
    date(2024, 4, 1),
    date(2024, 4, 2),
    date(2024, 8, 15),
    date(2024, 8, 16),
    date(2024, 9, 10),
    date(2025, 1, 31),
    date(2025, 9, 1),
    date(2026, 3, 16),
    date(2026, 11, 20),
]
INVALID_DATES = [
    None,
    "",
    "null",
    "TBD",
    "2023-02-30",
    "2024-7-1",
    "2024-07-01T00",
    "11/23/2019",
]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str | StructType
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_raw_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    return create_df(spark, rows, RAW_SCHEMAS[table_name])


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write raw rows as Parquet, omitting `months_predict` to match the standard request export."""
    schema = StructType(
        [field for field in RAW_SCHEMAS[table_name] if field.name != "months_predict"]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_tables(input_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for name in RAW_SCHEMAS:
        write_rows(input_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(input_dir)


def month_range(start_month: date, count: int) -> list[date]:
    start = start_month.year * 12 + start_month.month - 1
    return [
        date(index // 12, index % 12 + 1, 1) for index in range(start, start + count)
    ]


def make_clean_tables() -> dict[str, list[tuple]]:
    """Build valid tables for two locations with 26 selling days per month since 1998."""
    history = [
        (location, str(month), 26, "1990-01-01", 1.5, _make_load_timestamp(month, 35))
        for location in ("1", "2")
        for month in month_range(date(1998, 1, 1), 344)
    ]
    requests = [
        (location, "2026-09-20", "1990-01-01", "null", "STD", "T01")
        for location in "12"
    ]
    return {"sales_days_future": requests, "sales_monthly": history}


def make_dirty_tables(seed: int, locations: int = 16) -> dict[str, list[tuple]]:
    """Generate tables for a small store chain with frequent data quality issues and edge cases."""
    generator = _DirtyDataGenerator(seed, locations)
    return {
        "sales_days_future": generator.repeated(generator.requests()),
        "sales_monthly": generator.repeated(generator.history()),
        "reinvestment_projects": generator.repeated(generator.projects()),
        "cannibalization": generator.repeated(generator.factors()),
        "reinvest_factors": generator.repeated(generator.factors()),
        "price_changes": [
            (generator.any_location(), generator.share()) for _ in range(locations)
        ],
        "delivery_lines": generator.delivery_lines(),
    }


def make_boundary_value_tables() -> dict[str, list[tuple]]:
    """Generate dirty tables with added boundary values for dates, numbers and strings."""
    tables = make_dirty_tables(seed=7)
    loaded_at = datetime(2026, 5, 5)
    int_min, int_max = -(2**31), 2**31 - 1
    tables["sales_days_future"] += [
        ("501", "1500-03-10", "0001-01-01", "9999-12-31", "OCL", "x"),
        ("502", "2199-06-20", "2000-01-01", "2200-03-15", "STD", None),
        ("503", "2205-01-01", "2000-01-01", None, "STD", None),
        ("504", "2025-09-20", "9999-12-31", None, "STD", None),
        ("505", "2025-09-20", "2025-10-15", "2025-10-03", "OCL", None),
        ("506", "2025-09-20", "2026-02-01", None, "OCL", None),
        ('a,"b', "2025-09-20", "2020-01-01", None, "\U0001f600", None),
        ('a,"b', "2025-09-20", "2020-01-01", None, "\uffff", None),
        ("\t7", "2025-09-20", "2020-01-01", None, "NULL", None),
    ]
    tables["sales_monthly"] += [
        ("501", "0001-01-01", int_max, None, 1e300, loaded_at),
        ("501", "1500-01-01", int_min, "1582-10-10", 5e-324, datetime.min),
        ("501", "9999-11-30", 3, None, 2.0, datetime(9999, 12, 30, 23, 59, 59)),
        ('a,"b', "2025-08-01", 26, None, 1.25, loaded_at),
        ("\t7", "2025-08-01", 26, None, -0.0, loaded_at),
        ("7", "\t2025-08-01", 26, None, 1.0, loaded_at),
        *(
            (
                "506",
                str(month),
                int_max if month.month % 2 else int_min,
                None,
                1.0,
                loaded_at,
            )
            for month in month_range(date(2025, 1, 1), 12)
        ),
    ]
    tables["reinvestment_projects"] += [
        ("501", "0001-01-01", "0001-02-01"),
        ("505", "9999-12-01", "9999-12-20"),
        ("506", "1500-01-01", "2026-03-05"),
    ]
    tables["cannibalization"] += [
        ("506", "2026-03-01", 1e300),
        ("506", "0001-01-01", -0.0),
    ]
    return tables


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _make_load_timestamp(month: date, offset_days: float) -> datetime:
    return datetime.combine(month, time()) + timedelta(days=offset_days)


class _DirtyDataGenerator(Random):
    def __init__(self, seed: int, locations: int):
        super().__init__(seed)
        self.numbers = [*range(1, locations), 7000000001]

    def rarely(self, edge_cases: list, default, probability: float = 0.04):
        return self.choice(edge_cases) if self.random() < probability else default

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows

    def location(self, loc_num: int) -> str | None:
        formatted = self.choice([str(loc_num), f"{loc_num:05d}", f" {loc_num} "])
        return self.rarely([None, "", "  ", "null", "Süd"], formatted, 0.02)

    def any_location(self) -> str | None:
        return self.location(self.rarely([999], self.choice(self.numbers)))

    def day(self, day: date) -> str | None:
        return self.rarely([*INVALID_DATES, f" {day} "], str(day))

    def near(self, base_date: date, min_offset: int, max_offset: int) -> date:
        return base_date + timedelta(days=self.randint(min_offset, max_offset))

    def share(self) -> float | None:
        return self.rarely(
            [None, math.nan, math.inf, 0.0], self.randint(-90, 90) / 1000, 0.15
        )

    def requests(self) -> list[tuple]:
        rows = []
        for loc_num in self.numbers[1:]:
            for forecast_date in self.choices(FORECAST_DATES, k=self.randint(1, 4)):
                nearby_date = self.near(forecast_date, -60, 900)
                open_date = self.choice(
                    [date(1927, 3, 9), date(2001, 6, 1), date(2024, 9, 1), nearby_date]
                )
                close_date = self.choice(
                    [
                        None,
                        None,
                        None,
                        self.near(forecast_date, -70, 400),
                        self.near(forecast_date, 364, 366),
                    ]
                )
                rows.append(
                    (
                        self.location(loc_num),
                        self.day(forecast_date),
                        self.day(open_date),
                        self.day(close_date) if close_date else "null",
                        self.rarely(
                            [None, "", "ocl", "POD"], self.choice(["STD", "OCL "]), 0.2
                        ),
                        self.choice(
                            [None, "T01", "港区 B", 'T03, was "T07"', "two\nlines \\"]
                        ),
                    )
                )
        # Location 2 closes before location 3 opens, leaving a gap in this forecast date's months.
        return rows + [
            ("2", "2025-06-05", "2001-01-01", "2025-10-17", "STD", "T01"),
            ("3", "2025-06-05", "2026-03-04", "null", "STD", "T01"),
        ]

    def history(self) -> list[tuple]:
        rows = []
        for loc_num in self.numbers:
            num_months = self.choice([5, 11, 12, 40, 160, 160])
            for month in month_range(date(2013, 6, 1), 160)[-num_months:]:
                if (
                    date(2020, 2, 1) <= month <= date(2020, 7, 1)
                    or self.random() < 0.04
                ):
                    continue
                for _ in range(self.choice([1, 1, 2, 4]) if month.year >= 2023 else 1):
                    days = self.rarely([None, -1, 0, 45], self.randint(20, 27), 0.1)
                    edge_case_factors = [
                        None,
                        None,
                        None,
                        math.nan,
                        -math.inf,
                        0.0,
                        -1.0,
                        9.9,
                        19.0,
                    ]
                    rows.append(
                        (
                            self.location(loc_num),
                            self.day(self.rarely([month.replace(day=17)], month)),
                            None if month == date(2022, 5, 1) else days,
                            self.day(date(2001, 6, 1)),
                            self.rarely(
                                edge_case_factors, self.choice([1.5, 1.6, 1.75]), 0.25
                            ),
                            _make_load_timestamp(
                                month,
                                self.choice([33.5, 33.5, 45, 46, 46.99, 120.25, 400]),
                            ),
                        )
                    )
        return rows + [
            ("2", "2062-03-01", 3, "2001-06-01", 2.0, datetime(2026, 4, 3, 0, 0, 0, 7)),
            # An anchor inflation factor that compounds past 10 a few years into the forecast.
            ("3", "2025-04-01", 26, "2001-06-01", 9.5, datetime(2026, 10, 1)),
        ]

    def projects(self) -> list[tuple]:
        rows = []
        for _ in range(4 * len(self.numbers)):
            shutdown = self.rarely(
                [date(2026, 2, 1)], self.near(date(2024, 1, 1), 0, 1500), 0.2
            )
            reopen = self.near(shutdown, *self.choice([(0, 0), (-3, 20), (20, 200)]))
            reopen = self.rarely([date(2200, 1, 1)], reopen)
            rows.append((self.any_location(), self.day(shutdown), self.day(reopen)))
        return rows

    def factors(self) -> list[tuple]:
        return [
            (
                self.any_location(),
                self.day(self.near(date(2024, 1, 1), 0, 1500)),
                self.share(),
            )
            for _ in range(30 * len(self.numbers))
        ]

    def delivery_lines(self) -> list[tuple]:
        lines = []
        for file_name in (
            "a.csv",
            "a.csv",
            "b.CSV",
            "c.json",
            "d.Json",
            "e.txt",
            "f.csv.bak",
        ):
            arrived_at = _make_load_timestamp(date(2026, 10, 10), self.uniform(0, 70))
            is_json = file_name.lower().endswith(".json")
            raw_lines = [self._line(is_json) for _ in range(40)]
            numbered_lines = enumerate(
                raw_lines if is_json else [HEADER, *raw_lines], start=1
            )
            lines += [
                (file_name, arrived_at, line_num, text)
                for line_num, text in numbered_lines
            ]
        return [(line_id, *line) for line_id, line in enumerate(lines)]

    def _line(self, is_json: bool) -> str | None:
        values = [
            self.rarely(self.numbers, self.any_location(), 0.3),
            self.day(self.choice(month_range(date(2026, 1, 1), 11))),
            self.rarely([None, "n/a", 26.5, 2**31, -1], self.randint(20, 27), 0.2),
            self.day(date(2001, 6, 1)),
            self.rarely([None, "1,5", 2], 1.75, 0.2),
        ]
        if is_json:
            fields = [*zip(HEADER.split(","), values), ("remark", "x")]
            text = json.dumps(dict(self.sample(fields, self.rarely([5], 6, 0.3))))
        else:
            cells = ["" if value is None else str(value) for value in values]
            text = ",".join(
                f'"{c}"' if "," in c or self.random() < 0.2 else c for c in cells
            )
        malformed_lines = [None, "", "  ", HEADER, text[:9], f"{text},extra"]
        return self.rarely(
            [*malformed_lines, f"[{text}]" if is_json else ",,,,"], text, 0.2
        )
