"""Generate small standard tables by randomly sampling edge-case values.

All data is synthetic, including the identifiers and the deliberately malformed text.
"""

from __future__ import annotations

import json
from codecs import BOM_UTF8
from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

TOKENS = [
    *[
        "",
        " ",
        "  ",
        "a",
        "a ",
        "a  ",
        " a",
        "A",
        "007",
        "7",
        "-7",
        "NA",
        "null",
        "Not_Avail",
        "ssn",
        "#",
        "\\",
    ],
    *[
        "\x00",
        "\x01",
        "t\tab",
        "c\rr",
        "l\nf",
        "crlf\r\n",
        '"',
        '"\n"',
        '""',
        "a,b/c",
        "^z",
        "\nXY9",
    ],
    *[
        "\xe9",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{GRINNING FACE}AB1",
        "\N{REPLACEMENT CHARACTER}",
    ],
    *["123456789", "123-45-6789", "AB1", "AB1".ljust(20), "tokenised_data"],
    *[f"t{number}" + " " * (number % 3) for number in range(20)],
    *[f"t{number}" for number in range(40)],
]
IDENTIFIER_VARIANTS = [
    *[
        "123456789",
        "123-45-6789",
        "123456789.0",
        "\xa0123456789\x1f",
        "000123456",
        "987654321",
        "98765432",
    ],
    *[
        "",
        "\N{IDEOGRAPHIC SPACE}\x85",
        "-",
        ".0",
        "..00",
        "1.-0",
        "10.05",
        "- 1",
        "12345678\n-",
        "N/A",
    ],
    *[
        "AB1",
        " AB1 ",
        "ab1",
        "A\x01B",
        "A\tB",
        "A\nB",
        "\N{ZERO WIDTH SPACE}AB1",
        "\N{FULLWIDTH DIGIT ONE}" * 9,
    ],
    *[
        "X" * 20,
        "X" * 20 + "1",
        "X" * 20 + "2",
        "\N{GRINNING FACE}" * 21,
        "e\N{COMBINING ACUTE ACCENT}1",
    ],
]
CLEAR_VALUES = [
    *[
        "123456789",
        "000123456",
        "987654321",
        "105",
        "1",
        "A\x01B",
        "A\nB",
        "actual_data",
        "X" * 20,
    ],
    *[value.ljust(20) for value in ("AB1", "ab1", "A\tB", "123456789")],
]
GROUPS = ["ssn", "licence_no", "ssn", "licence_no", "account_no"]
SOURCES = ["claims", "Claims", "billing", "unknown", ""]
TIMES = [
    *[
        datetime(2024, 11, 30),
        datetime(2025, 1, 31, 23, 59, 59, 999_999),
        datetime(2025, 2, 1),
    ],
    *[
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 4, 1, 2),
        datetime(2025, 4, 1, 3),
        datetime(2025, 9, 1, 2),
    ],
    *[
        datetime(2025, 12, 24),
        datetime(2026, 1, 1, 2),
        datetime(2026, 1, 1, 2, 0, 0, 1),
        datetime(2026, 6, 1),
    ],
]
DELIMITERS = [
    "|",
    "^",
    ",",
    "\t",
    "\x01",
    "\\",
    ".",
    "||",
    "\xa7",
    "\N{EURO SIGN}",
    "x",
]
NOTES = [
    *["x 123-45-6789;987654321", "1123456789", "123-456789", "9-000-12-3456-9"],
    *['"a', "caf\xe9 \N{EURO SIGN}", "a\rb"],
]
INVALID_UTF8 = [b"\xe9", b"\x81\x9d", b"\xc0\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80"]


def write_edge_case_tables(
    folder: Path, like: Path, seed: int = 0, n_rows: int = 200
) -> None:
    """Write all standard tables to ``folder``, using the schemas of the tables in ``like``."""
    rng = _RandomDataGenerator(seed)
    specs = [rng.spec(file_id) for file_id in range(n_rows // 5)]
    records = [rng.record(record_id) for record_id in range(n_rows)]
    attributes = [rng.attributes() for _ in range(n_rows // 2)]
    tables = {
        "feed_specs": specs,
        "feed_lines": [line for spec in specs for line in rng.lines(spec[0], spec[4])],
        "party_intake": records + records[::7],
        "ident_history": [
            rng.version(hist_id)
            for hist_id in rng.sample(range(-n_rows, 10 * n_rows), n_rows)
        ],
        "master_tokens": [
            rng.variant(rng.choice(attributes)) for _ in range(n_rows // 2)
        ],
        "token_vault": [
            (*rng.variant(rng.choice(attributes)), *rng.audit())
            for _ in range(n_rows * 2 // 3)
        ],
        "token_ledger": [
            (rng.choice(GROUPS), rng.choice(TOKENS), rng.randrange(8))
            for _ in range(n_rows // 2)
        ],
        "export_runs": [
            (run_id, rng.choice(TIMES[1:6]), rng.randrange(10, 16))
            for run_id in (1, 2, 4, 9)[:n_rows]
        ],
        "service_calls": [rng.call(call_id) for call_id in range(n_rows)],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = pq.read_schema(like / f"{name}.parquet")
        row_dicts = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema), folder / f"{name}.parquet"
        )


class _RandomDataGenerator(Random):
    def maybe(self, values: list, null_probability: float = 0.1):
        return None if self.random() < null_probability else self.choice(values)

    def spec(self, file_id: int) -> tuple:
        positions = self.choice(
            [
                [1],
                [4],
                [3, 1],
                [2, 3, 4],
                [2],
                [1, 2],
                [],
                [2, 2],
                [0, 1],
                [5],
                [None, 1],
            ]
        )
        groups, templates, dtypes = (
            [self.maybe(values, 0.02) for _ in positions]
            for values in (GROUPS, ["t1", "t2"], ["int", "str", "INT"])
        )
        dtypes += ["int"] * (self.random() < 0.08)
        file_name = self.choice(["feed.dat", "a [1]*.txt", "50% {x}.csv"])
        delimiter = self.choice(DELIMITERS)
        return (
            file_id,
            f"{file_id} {file_name}",
            "in/",
            "out/",
            delimiter,
            positions,
            groups,
            templates,
            dtypes,
        )

    def lines(self, file_id: int, delimiter: str) -> list[tuple]:
        values = [
            value for value in IDENTIFIER_VARIANTS + NOTES * 2 if "\n" not in value
        ]
        encoding = self.choice(["utf-8", "cp1252"])
        lines = []
        for line_no in sorted(
            self.sample(range(-5, 10**12), self.choice([0, 1, 2, 8, 12, 12, 12]))
        ):
            n_fields = self.choices([4, 2, 5], [40, 4 * bool(lines), 1])[0]
            line = delimiter.join(self.choices(values, k=n_fields)).encode(
                encoding, "ignore"
            )
            line = self.choices(
                [line, b"", line + self.choice(INVALID_UTF8)], [40, 8, 1]
            )[0]
            n_boms = self.choices([0, 1, 2], [20 if lines else 4, 3, 1])[0]
            lines.append(
                (
                    file_id,
                    line_no,
                    BOM_UTF8 * n_boms
                    + line
                    + b"\r" * self.choices([0, 1, 2], [12, 6, 1])[0],
                )
            )
        return lines

    def record(self, record_id: int) -> tuple:
        identifiers = [self.maybe(IDENTIFIER_VARIANTS) for _ in range(4)]
        return (
            record_id,
            self.maybe(range(150)),
            self.maybe(SOURCES),
            self.maybe(TIMES),
            *identifiers,
        )

    def version(self, hist_id: int) -> tuple:
        timestamps = self.maybe(TIMES), self.choice(TIMES)
        tokens = (
            self.maybe(TOKENS, 0.3),
            self.maybe(TOKENS, 0.3),
            self.maybe([7, -7, 123456789, 2**63 - 1]),
        )
        return hist_id, self.randrange(150), self.maybe(SOURCES), *timestamps, *tokens

    def attributes(self) -> tuple:
        text_fields = self.maybe(TOKENS[:30], 0.05), self.maybe(
            ["active", "Active", ""], 0.05
        )
        created_on = self.maybe([date(2025, month, 28) for month in (1, 2, 3, 7)], 0.05)
        return (
            self.maybe(TOKENS, 0.05),
            self.maybe(GROUPS, 0.05),
            *text_fields,
            created_on,
            self.maybe([1, 2], 0.05),
        )

    def variant(self, row: tuple) -> tuple:
        return tuple(
            new_value if self.random() < 0.06 else value
            for value, new_value in zip(row, self.attributes())
        )

    def audit(self) -> tuple:
        return (
            self.maybe(TIMES),
            self.maybe(SOURCES),
            self.maybe(self.choice([CLEAR_VALUES, TOKENS]), 0.2),
        )

    def call(self, call_id: int) -> tuple:
        def make_item(**fields) -> dict:
            return {
                "data": self.maybe(CLEAR_VALUES + IDENTIFIER_VARIANTS),
                "token": self.maybe(TOKENS),
                **fields,
            }

        count = self.randrange(4)
        request = self.body(
            [make_item(tokengroup=self.maybe(GROUPS)) for _ in range(count)]
        )
        response = self.body(
            [
                make_item(status=self.maybe(["ok", "ok", "error"]), extra=[{}])
                for _ in range(count)
            ]
        )
        outcome = self.maybe(range(900)), self.maybe([200, 200, 200, 200, 401, 503])
        attempt = (
            self.randrange(90),
            self.randint(1, 2),
            self.choice(["tokenize", "detokenize"]),
        )
        return (
            call_id,
            *attempt,
            self.choice(TIMES),
            *outcome,
            request,
            self.maybe([response], 0.05),
        )

    def body(self, items: list[dict]) -> str:
        text = json.dumps(items, ensure_ascii=self.random() < 0.5)
        valid = [text, f" {text}\n", text.replace("\\t", "\t").replace("\\n", "\n")]
        malformed = [
            text[:-1],
            f"{text} junk",
            f"{text}]",
            text[1:-1],
            text.replace('"', "'"),
            "<html>",
            "",
            "null",
        ]
        malformed += [
            json.dumps([*items[1:], *filler]) for filler in ([], [None], [1], [[]])
        ]
        return self.choice(valid if self.random() < 0.8 else malformed)
