"""Generate a small source, warehouse dump and extract history covering the edge cases the input rules allow.

All data is synthetic, including the deliberately malformed JSON, dates and text.
"""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

from martloom.plans.marts import DAILY_MARTS
from martloom.schema import TENANT, Field, Table
from martloom.sources.extracts import EXTRACT
from martloom.sources.tables import AGREEMENT, DATA_TABLES, INTERVENTION, USER
from tests.support.rows import write_rows, write_source

TENANTS = [
    "vorava",
    "Vorava",
    "007",
    "7",
    "d'ormuth",
    "",
    " padded ",
    'a/b=c%20d+e:"f"',
    "null",
    "名前🌱",
    "x" * 51,
]
HOT_TENANT = TENANTS[0]
WITHOUT_ROWS = "hollow"
WITHOUT_TABLES = "leftover"
VANISHED = "vanished"

JSON_TEXTS = [
    None,
    "null",
    "{}",
    "[]",
    " 7 ",
    "-0",
    '"text"',
    "true",
    '{"visits_planned": 4, "visits_done": 1}',
    '{"visits_done":9,"visits_planned":2,"share":1.10,"big":1e2,"tiny":2.5E-7,"huge":1E16}',
    '{"visits_planned": 1, "visits_done": 1, "visits_planned": 5}',
    '{"visits_planned": "3", "visits_done": 1}',
    '{"visits_planned": 3.0, "visits_done": 1}',
    '{"visits_planned": -0, "visits_done": 0}',
    '{"visits_planned": 1000000000, "visits_done": 1}',
    '{"visits\\u005fplanned": 6, "visits_done": 0, "inner": {"visits_done": 8}}',
    '{"a.b": [1, {"c": null}], "": false, "A": {"k": 1, "k": 2}, "a": null, "a": "é/\\/\\n🌱"}',
    '{\r\n\t"n" : 123456789012345678901234567890 }',
    '"{\\"visits_planned\\": 2, \\"visits_done\\": 2}"',
    '{"note": "' + "n" * 488 + '"}',
    '{"note":"' + "n" * 489 + '"}',
    '{"note": "' + "é" * 90 + '"}',
    "",
    " ",
    "{",
    "{'a': 1}",
    '{"a": 1,}',
    "[1, 2] 3",
    "NaN",
    '{"a": Infinity}',
    "01",
    '"a\nb"',
    '{"a": 1}}',
    "1, 2",
    '1, "closed": true} {',
]

# Valid JSON objects at or beyond the limits of Spark's parser. All are already normalized.
OVERSIZED_JSON = [
    '{"n": ' + "9" * 5000 + ', "visits_planned": 3, "visits_done": 1}',
    '{"' + "k" * 100_000 + '": true}',
    '{"' + "k" * 50_000 + '": null}',
    '{"deep": ' + "[" * 20_000 + "]" * 20_000 + "}",
    '{"deep": ' * 20_000 + '"\\u00e9"' + "}" * 20_000,
]

AMOUNTS = [
    None,
    "0",
    "1.005",
    "-1.005",
    "0.004",
    "12.5",
    "12.5",
    "880.125",
    "9999999999.994",
    "9999999999.995",
    "-9999999999.995",
    "99999999999.999",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    "NULL",
    "active",
    "Active",
    "active ",
    " a",
    'say "hi", \\ ok',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#",
    "\\N",
    '""',
    "é",
    "名前",
    "🌱",
    "～",
    "tab\t",
]

DATE_TEXTS = [
    None,
    "2020-02-29",
    "2021-12-31",
    "1582-10-10",
    "2019-02-29",
    "2020-2-9",
    " 2020-02-09",
    "",
    "2020-02-09\n",
    "2020-02-09 00:00:00",
    "20200209",
]

INSTANT_TEXTS = [
    None,
    "2020-02-29 23:59:59",
    "2020-03-08 02:30:00.5",
    "2020-01-01 00:00:00.000001+05:30",
    "2019-12-31 23:00:00-03:30",
    "2020-01-01 24:00:00",
    "2020-01-01 10:00:60",
    "2020-01-01T10:00:00",
    "2020-01-01 10:00:00Z",
    "2020-01-01 10:00:00.1234567",
    "2020-01-01",
    "2020-02-30 10:00:00",
    "",
]

_MAX_LENGTHS = {
    (source_table.name, field.source_column): field.max_length
    for mart in DAILY_MARTS
    for role, source_table in [
        (None, mart.root),
        *((join.role, join.table) for join in mart.lookups),
    ]
    for field in mart.fields_of(role)
}
_START = datetime(2020, 2, 24, tzinfo=timezone.utc)


def write_edge_case_dataset(directory: Path, seed: int = 7) -> str:
    generator = _RowGenerator(seed)
    rows_by_table = {table.name: generator.source_rows(table) for table in DATA_TABLES}
    write_source(directory, [], catalog=generator.catalog(), **rows_by_table)
    for mart in DAILY_MARTS:
        write_rows(
            directory / f"wh_{mart.name}.parquet",
            mart,
            generator.stored(mart, rows_by_table[mart.root.name]),
        )
    write_rows(
        directory / f"{EXTRACT.name}.parquet", EXTRACT, generator.extract_lines()
    )
    return str(directory)


class _RowGenerator(random.Random):
    def ids(self, tenant: str) -> list[int]:
        return [-3, 0, *range(1, 45 if tenant == HOT_TENANT else 9), 70_000, 2**62]

    def reference(self, tenant: str) -> int | None:
        """Return a skewed foreign key: about a third reference id 1, and some are null or dangling."""
        return (
            1
            if self.random() < 1 / 3
            else self.choice([None, None, 40, 999, *self.ids(tenant)])
        )

    def text(self, max_length: int | None) -> str | None:
        if max_length and self.random() < 0.08:
            valid_texts = [
                "🌱" * max_length,
                "é" * max_length + "  ",
                "a" + " " * max_length,
                " " * (max_length + 1),
            ]
            return self.choice(
                [
                    *valid_texts,
                    *valid_texts,
                    "a" * (max_length + 1),
                    "a" * max_length + "\t",
                ]
            )
        return self.choice(
            [
                text
                for text in EDGE_CASE_TEXTS
                if not max_length or len(text or "") <= max_length
            ]
        )

    def value(self, table: Table, field: Field, tenant: str):
        if field.name in ("hact_values", "metadata"):
            return self.choice(JSON_TEXTS if self.random() < 0.6 else JSON_TEXTS[:12])
        if field.name in ("vendor_number", "email") and self.random() < 0.7:
            return self.choice([" V{} ", "v{}", "É{}", "é{}"]).format(
                self.randrange(40)
            )
        if field.name == "rating":
            return self.choice(["Low", "Medium", "Significant", "High", "low", None])
        if field.type == "string":
            return self.text(_MAX_LENGTHS.get((table.name, field.name)))
        if field.type == "bigint":
            return self.reference(tenant)
        if field.is_amount:
            amount = self.choice(AMOUNTS if self.random() < 0.5 else AMOUNTS[:8])
            return amount and Decimal(amount)
        choices_by_type = {
            "boolean": [True, False, False],
            "timestamp": [_START + timedelta(days=n, microseconds=n) for n in range(5)],
            "date": [
                date(2025, 1, 1),
                date(2018, 1, 1) + timedelta(days=self.randrange(3300)),
            ]
            * 3,
        }
        return self.choice([None, *choices_by_type[field.type]])

    def source_rows(self, table: Table) -> list[dict]:
        rows = []
        for tenant in [HOT_TENANT] if table == USER else [*TENANTS, WITHOUT_TABLES]:
            for row_id in self.ids(tenant) * (1 if "id" in table.columns else 2):
                row = {
                    field.name: self.value(table, field, tenant)
                    for field in table.fields
                }
                rows.append(row | {TENANT: tenant, "id": row_id})
        return rows

    def catalog(self) -> list[dict]:
        declared_columns = INTERVENTION.columns[1:]
        drifted_schemas = [
            declared_columns[::-1],
            declared_columns[2:],
            [*declared_columns, "z", "Z", "z"],
            [None, *declared_columns],
        ]
        columns_by_tenant = dict(
            zip(TENANTS[1:], [*drifted_schemas, [*declared_columns, "id"], []])
        )
        entries = [
            (
                tenant,
                table.name,
                (
                    columns_by_tenant.get(tenant, declared_columns)
                    if table == INTERVENTION
                    else ["id"]
                ),
            )
            for tenant in [*TENANTS, WITHOUT_ROWS]
            for table in DATA_TABLES
            if not table.shared
            and (tenant, table.name) not in [("7", "staff"), ("null", "partner")]
        ]
        entries += [
            (WITHOUT_TABLES, "Agreement", ["id"]),
            ("public", "user", USER.columns),
        ]
        return [
            dict(zip([TENANT, "table_name", "column_names"], entry))
            for entry in entries
        ]

    def stored(self, mart, root_rows: list[dict]) -> list[dict]:
        """Generate warehouse rows from the root table, with missing, duplicate and stale rows and removed tenants."""
        removed_tenant_rows = [
            root_row | {TENANT: tenant}
            for tenant in (WITHOUT_ROWS, VANISHED)
            for root_row in root_rows[:3]
        ]
        deleted_rows = [root_row | {"id": 555} for root_row in root_rows[::25]]
        rows = []
        for root_row in [*root_rows, *removed_tenant_rows, *deleted_rows]:
            for _ in range(self.choice([0, 1, 1, 2, 3])):
                row = {
                    field.name: self.stored_value(mart, field, root_row)
                    for field in mart.fields
                }
                rows += [row] * self.choice([1, 1, 2])
        return [
            row for row in rows if len(row[TENANT]) <= 50 and row[TENANT] != "Vorava"
        ]

    def stored_value(self, mart, field: Field, root_row: dict):
        use_source_value = field.required or (not field.role and self.random() < 0.95)
        value = (
            root_row[field.source_column]
            if use_source_value
            else self.value(mart, field, root_row[TENANT])
        )
        if field.json:
            return self.choice(["null", '{"a": 1}', '{"a":1}'])
        if field.is_amount:
            return self.choice([None, Decimal("-0.10"), Decimal("9999999999.99")])
        return (
            value[: field.max_length]
            if isinstance(value, str) and not field.required
            else value
        )

    def extract_lines(self) -> list[dict]:
        """Generate eight daily runs with gaps, late-arriving lines, retries, duplicates and runs without agreements."""
        lines = []
        for tenant in TENANTS:
            rows_by_id = {
                row_id: self.extracted(tenant) for row_id in self.ids(tenant)[:14]
            }
            for day in range(8):
                if self.random() < 0.2:
                    continue
                sampled_ids = self.choices([None, *rows_by_id], k=len(rows_by_id) * 2)
                for row_id in (
                    [None]
                    if self.random() < 0.15 or (tenant, day) == ("7", 7)
                    else sampled_ids
                ):
                    if row_id is not None and self.random() < 0.15:
                        rows_by_id[row_id] = self.extracted(tenant)
                    received_at = _START + timedelta(
                        days=day, hours=self.choice([0, 13, 23.99, 24, 80])
                    )
                    run_metadata = {
                        "run_date": (_START + timedelta(days=day)).date(),
                        "received_at": received_at,
                    }
                    lines.append(
                        rows_by_id.get(row_id, {})
                        | run_metadata
                        | {TENANT: tenant, "id": row_id}
                    )
        self.shuffle(lines)
        lines = [line | {"line_id": line_id} for line_id, line in enumerate(lines)]
        return lines + self.choices(lines, k=len(lines) // 10)

    def extracted(self, tenant: str) -> dict:
        row = {
            field.name: self.value(AGREEMENT, field, tenant)
            for field in AGREEMENT.fields
        }
        for field in AGREEMENT.fields:
            if texts := {"date": DATE_TEXTS, "timestamp": INSTANT_TEXTS}.get(
                field.type
            ):
                row[field.name] = self.choice(
                    texts if self.random() < 0.2 else texts[:3]
                )
        return row
