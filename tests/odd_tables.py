"""Small tables of edge-case rows. All names, emails and corrupt text are synthetic.

The tables satisfy only the constraints that the real tables guarantee. In particular, ``seq`` is not ordered by
``delivered_on``, rows are in random order, and the data is heavily skewed towards one ID, one email and one buyer.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.document_specs import KPI_COLLECTIONS
from tillhouse.sources import inputs
from tillhouse.specs import CUSTOMERS, PURCHASES

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

MISSING_VALUES = [None, "", "N/A", "nan", "NULL", "-1.#IND"]
EDGE_CASE_IDS = [
    " ",
    "3.5",
    "1e2",
    "x",
    "٣",
    "1 2",
    "\t4",
    "1234567890123456789",
    "-7",
    "-0",
    "999999999999999999",
]
EDGE_CASE_AMOUNTS = [
    "0",
    "-0.004",
    "0.005",
    "-12.345",
    "7.",
    ".5",
    "1,5",
    "1e3",
    " 8.10 ",
    "+3",
    "999999999999.995",
    "NAN",
]
EDGE_CASE_DATES = [
    "2024",
    "2024-02-30",
    "2023-2-29",
    "2024-2-29 1:2:3",
    "2024-12-30 24:00:00",
    "2024-12-31 23:59:60",
    "2024-12-31T10:00:00",
    " 2025-1-5 ",
    "1677-12-31",
    "1678-01-01",
    "2261-12-31",
    "2262-01-01",
]
COUNTRIES = ["Portugal"] * 4 + [
    "portugal",
    "Portugal ",
    "Suède",
    "Sue\u0300de",
    "\uff21",
    "\U0001f30d",
    'a,"b"',
    " ",
]
EDGE_CASE_TEXTS = [
    "a,b",
    '"',
    'say "hi"',
    " padded ",
    "back\\slash\\",
    "tab\there",
    "#note",
    "\U0001f600",
    "x" * 5000,
]
CONTROL_CHAR_TEXTS = ["two\nlines", "carriage\rreturn", "both\r\nkinds", '"\0']


def write_tables(data_dir: Path, rows: Mapping[str, Sequence[tuple]]) -> str:
    """Write each input table as Parquet from ``rows``, keyed by table name. Omitted tables are written empty."""
    for table in inputs.TABLES:
        schema = pa.schema(
            {name: _ARROW_TYPES[sql_type] for name, sql_type in table.columns.items()}
        )
        records = [
            dict(zip(table.columns, row, strict=True))
            for row in rows.get(table.name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), inputs.location(data_dir, table)
        )
    return str(data_dir)


class EdgeCaseRowGenerator:
    """Generate rows for all input tables from a single random seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "clients_bronze": self._delivered(
                self._customers(400, CONTROL_CHAR_TEXTS) + self._chain(25)
            ),
            "achats_bronze": self._delivered(self._purchases(1500, CONTROL_CHAR_TEXTS)),
            "source_lines": self._source_lines(),
            "served_documents": self._served_documents(),
            "refresh_log": self._refresh_log(),
            "api_responses": self._api_responses(),
        }

    def _mostly(self, default, edge_cases: Sequence, edge_case_rate: float = 0.15):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def _id(self, number: int) -> str | None:
        template = self.random.choice(["{}", "{}", "{}", "00{}", "{}.0", " +{}. "])
        return self._mostly(
            template.format(number), MISSING_VALUES + EDGE_CASE_IDS, 0.1
        )

    def _day(self) -> date:
        base_date = self.random.choice(
            [
                date(2024, 12, 24),
                date(2025, 9, 24),
                date(2025, 11, 24),
                date(2025, 12, 24),
            ]
        )
        return base_date + timedelta(self.random.randrange(16))

    def _customer_id(self) -> str | None:
        return self._id(self._mostly(self.random.randrange(160), [1], 0.33))

    def _customers(self, count: int, extra_texts: Sequence[str] = ()) -> list[tuple]:
        edge_case_emails = [
            " ",
            "  ",
            "NONE@example.test ",
            "É@example.test",
            "é@example.test",
        ]
        edge_case_emails += ["none@example.test"] * 8
        rows = [
            (
                self._customer_id(),
                self._mostly(
                    "Ana", [*MISSING_VALUES, *EDGE_CASE_TEXTS, *extra_texts], 0.6
                ),
                self._mostly(
                    f"u{self.random.randrange(900)}@example.test",
                    MISSING_VALUES + edge_case_emails,
                    0.3,
                ),
                self._mostly(
                    str(self._day() - timedelta(self.random.choice([0, 0, 730]))),
                    MISSING_VALUES + EDGE_CASE_DATES,
                ),
                self._mostly(self.random.choice(COUNTRIES), MISSING_VALUES),
            )
            for _ in range(count)
        ]
        return self._with_copies_and_blanks(rows)

    def _chain(self, length: int) -> list[tuple]:
        return [
            (
                str(1000 + link + offset),
                "Link",
                f"chain{link}@example.test",
                "2024-01-01",
                self.random.choice(COUNTRIES),
            )
            for link in range(length)
            for offset in (0, 1)
        ]

    def _purchases(self, count: int, extra_texts: Sequence[str] = ()) -> list[tuple]:
        rows = [
            (
                self._id(self.random.randrange(count)),
                self._mostly(self._customer_id(), ["1003", "1020", "5000"], 0.05),
                self._mostly(
                    f"{self._day()} 10:{self.random.randrange(60)}:00",
                    MISSING_VALUES + EDGE_CASE_DATES,
                ),
                self._mostly(
                    f"{self.random.uniform(-300, 2500):.3f}",
                    MISSING_VALUES + EDGE_CASE_AMOUNTS,
                    0.25,
                ),
                self._mostly(
                    self.random.choice(["Lamp", "Lamp", "lamp", "Desk"]),
                    [*MISSING_VALUES, *EDGE_CASE_TEXTS, *extra_texts],
                ),
            )
            for _ in range(count)
        ]
        return self._with_copies_and_blanks(rows)

    def _with_copies_and_blanks(self, rows: list[tuple]) -> list[tuple]:
        return [
            *rows,
            *self.random.choices(rows, k=len(rows) // 10),
            (None,) * 5,
            ("NA", "", None, "null", "n/a"),
        ]

    def _delivered(self, rows: list[tuple]) -> list[tuple]:
        seq_numbers = self.random.sample(range(-200_000, 400_000), len(rows))
        return [
            (seq, self._day(), *row) for seq, row in zip(seq_numbers, rows, strict=True)
        ]

    def _csv(
        self, columns: Sequence[str], header: Sequence[str], rows: list[tuple]
    ) -> list[str | None]:
        def format_field(value: str | None) -> str:
            value = value or ""
            needs_quotes = (
                "," in value or value.startswith('"') or self.random.random() < 0.1
            )
            return '"' + value.replace('"', '""') + '"' if needs_quotes else value

        lines = [",".join(map(format_field, header))]
        for row in rows:
            values = dict(zip(columns, row, strict=True))
            line = ",".join(format_field(values.pop(name, "extra")) for name in header)
            malformed_lines = [
                line + ",",
                line + ',"open',
                f'"a"b,{line}',
                line.split(",")[0],
                "\ufeff" + line,
                "\t",
            ]
            lines.append(
                self._mostly(line, [*malformed_lines, lines[0], None, "", "   "], 0.2)
            )
        return lines

    def _source_lines(self) -> list[tuple]:
        files = {}
        for spec, generate_rows in (
            (CUSTOMERS, self._customers),
            (PURCHASES, self._purchases),
        ):
            columns = list(spec.columns)
            headers = {
                -3: columns,
                2: columns[::-1],
                10: ["canal", *columns, columns[0]],
                11: columns[:-1],
                12: columns,
            }
            for drop_id, header in headers.items():
                files[drop_id, spec.file_name] = self._csv(
                    columns, header, generate_rows(70)
                )
            files[2, spec.file_name][0] = "\ufeff" + files[2, spec.file_name][0]
            files[12, spec.file_name][:1] = [None, " ", "\ufeff" + ",".join(columns)]
            files[13, spec.file_name] = [",".join(columns)]
            files[14, spec.file_name] = [None, "  "]
            files[15, spec.file_name] = ['"id_client,broken', "1,2"]
            files[16, spec.file_name] = ["\ufeff", ",".join(columns), "1"]
        for name in ("retours.csv", "Clients.csv", "a b/c=%20.csv", ""):
            files[2, name] = self._csv(
                "abcde", ["a", "d", "", "d", "e"], self._purchases(15)
            )
        files[3, "whole.csv"] = [
            "n,gap,none,big",
            "1,2,,1234567890123456789",
            " -2 ,,NA,1.",
        ]
        files[4, "bare.csv"] = ["only,header"]

        file_keys = [file_key for file_key, lines in files.items() for _ in lines]
        self.random.shuffle(file_keys)
        line_iters = {file_key: iter(lines) for file_key, lines in files.items()}
        rows = [
            (i * 400 - 100_000, *file_key, next(line_iters[file_key]))
            for i, file_key in enumerate(file_keys)
        ]
        return self.random.sample(rows, len(rows))

    def _time(self) -> datetime:
        offset = timedelta(
            hours=self.random.choice([0, 1, 26, 5040]),
            seconds=self.random.randrange(0, 150, 10),
        )
        return (
            datetime(2025, 3, 30, 1, 30)
            + offset
            + timedelta(microseconds=self.random.choice([0, 0, 999, 1500]))
        )

    def _document(self, collection: str, **extra_fields: object) -> object:
        day = self._day()
        defaults = {
            "annee_inscription": day.year,
            "annee": str(day.year),
            "mois": str(day)[:7],
            "jour": str(day),
            "pays": self.random.choice(COUNTRIES),
            "nb_clients": self.random.randrange(100),
            "total_ventes": self.random.choice([0, -1234, 12345678]),
            "table": self.random.choice(
                [
                    "ca_by_day_country",
                    "distribution_global",
                    "other",
                    "Other",
                    "",
                    "a/b",
                ]
            ),
            "libelle": self.random.choice(EDGE_CASE_TEXTS[:-1]),
            "last_updated": self._time().isoformat(),
        }
        numbers = [0.125, -0.5, 2.675, 1234.5, 7, 1e15, -1234567.891, 0.375]
        edge_cases = [
            None,
            "12",
            "NaN",
            12.0,
            3,
            True,
            [1],
            {"a": 1},
            "2025-02-30T00:00:00",
            "2025-01-01 00:00:00",
        ]
        edge_cases += [
            "2025-01-01T00:00:00Z",
            "2025-01-01T00:00:00.1234567",
            "2025-01-01T00:00:00.1",
        ]
        declared_fields = (
            KPI_COLLECTIONS[collection].fields
            if collection in KPI_COLLECTIONS
            else ("table", "libelle")
        )
        field_names = [
            *declared_fields,
            "last_updated",
            self.random.choice(list(defaults)),
        ]
        fields = {
            name: defaults.get(name, self.random.choice(numbers))
            for name in field_names
        } | extra_fields
        document = {
            name: self._mostly(value, edge_cases)
            for name, value in fields.items()
            if self.random.random() < 0.95
        }
        return self._mostly(
            document, [None, 5, [document], json.dumps(document), {}], 0.08
        )

    def _json(self, value: object) -> str:
        text = json.dumps(
            value,
            indent=self.random.choice([None, None, 1]),
            ensure_ascii=self.random.random() < 0.5,
        )
        return self._mostly(
            text,
            [
                text[:-1],
                text + " x",
                text + "]",
                f"{text},{text}",
                f" {text}\n",
                "",
                "oops",
            ],
        )

    def _served_documents(self) -> list[tuple]:
        collections = [
            *list(KPI_COLLECTIONS)[1:],
            "metadata",
            "metadata",
            "old one/%",
            *["ca_by_day_country"] * 6,
        ]
        sampled_collections = self.random.choices(collections, k=500)
        return [
            (
                self.random.choice(["a", "B", '"', "é"]) + str(i),
                name,
                self._json(self._document(name)),
            )
            for i, name in enumerate(sampled_collections)
        ]

    def _refresh_log(self) -> list[tuple]:
        names = [*list(KPI_COLLECTIONS)[:-1], "never_read"]
        return [
            (
                i,
                self.random.choice(names),
                self._mostly(self._time(), [None]),
                self._mostly(self._time(), [None]),
            )
            for i in range(80)
        ]

    def _api_responses(self) -> list[tuple]:
        routes = [
            *KPI_COLLECTIONS,
            "distribution_global",
            "distribution_global",
            "health",
            "",
            "ca_by_year_country/X",
        ]
        routes += [
            "metadata",
            "metadata/",
            "metadata/a/b",
            "metadata/other",
            "metadata/none",
        ]
        rows = []
        for request_id in range(500):
            route = self.random.choice(routes)
            documents = [
                self._document(route, _id=f"d{i}")
                for i in range(self.random.randrange(4))
            ]
            timings = [
                self._mostly(self.random.randrange(3000), [None, -5]) for _ in range(2)
            ]
            status = self._mostly(200, [None, 500, 404])
            requested_at = self._time()
            body = self._mostly(self._json(documents), [None], 0.05)
            rows.append((request_id, requested_at, route, status, *timings, body))
        return rows + self.random.choices(rows, k=60)
