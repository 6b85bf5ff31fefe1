"""Test column expressions against known examples and Python equivalents. All identifiers are synthetic."""

import json
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cloakroom.functions.cleaning import WHITESPACE, clean
from cloakroom.functions.delimited import delimiter_pattern, field_count, report_line
from cloakroom.functions.encoding import decode_windows_1252, line_content
from cloakroom.functions.payloads import decode_items
from tests.support import table


def evaluate(spark, data_type, values, build_expr):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(build_expr(F.col("value"))).collect()]


def test_whitespace_matches_python_isspace():
    assert set(WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


@pytest.mark.parametrize(
    ("dtype", "cases"),
    [
        (
            "int",
            {
                "000-12-3456": "000123456",
                "123.0": "123",
                "10.05": "105",
                "1.-0": "1",
                "..00": ".0",
                "- 1": " 1",
            },
        ),
        ("int", {"-": None, " .0 ": None, None: None}),
        (
            "str",
            {
                " AB1\xa0": "AB1".ljust(20),
                "\N{GRINNING FACE}" * 25: "\N{GRINNING FACE}" * 20,
                "   ": None,
            },
        ),
        (
            "text",
            {
                "\ta-b.0\x1f": "a-b.0",
                "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
                "": None,
            },
        ),
    ],
)
def test_clean_normalizes_values_by_dtype(spark, dtype, cases):
    assert evaluate(spark, "string", cases, lambda value: clean(value, dtype)) == list(
        cases.values()
    )


def test_decode_windows_1252_preserves_unassigned_bytes(spark):
    decoded = evaluate(
        spark,
        "binary",
        [b"caf\xe9\x80", b"\x81\x8d\x8f\x90\x9d", b""],
        decode_windows_1252,
    )
    assert decoded == ["caf\xe9\N{EURO SIGN}", "\x81\x8d\x8f\x90\x9d", ""]


def test_line_content_strips_at_most_one_bom_and_carriage_return(spark):
    bom = b"\xef\xbb\xbf"
    lines = [bom + b"\r", bom * 2 + b"a\r\r", b""]
    assert evaluate(
        spark, "binary", lines, lambda raw: line_content(raw, F.lit(True))
    ) == [b"", bom + b"a\r", b""]
    assert evaluate(
        spark, "binary", lines[:1], lambda raw: line_content(raw, F.lit(False))
    ) == [bom]


def test_report_line_escapes_with_slash(spark):
    lines = evaluate(
        spark,
        "string",
        ["a,b/c", ' "x"\r\n', None],
        lambda value: report_line([value, F.lit(1)]),
    )
    assert lines == ["a/,b//c,1", ' "x"/\r/\n,1', ",1"]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text("ab|\\.^$[E\t\xa7"),
            st.text("a|\\.^$[E\t\xa7", min_size=1, max_size=2),
        )
    )
)
def test_delimiters_are_matched_literally(spark, cases):
    line = F.col("line")
    delimiter = F.col("delimiter")
    df = table(spark, "line string, delimiter string", cases)
    actual = df.select(
        F.split(line, delimiter_pattern(delimiter)), field_count(line, delimiter)
    ).collect()
    assert actual == [(text.split(sep), len(text.split(sep))) for text, sep in cases]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text()))
def test_arbitrary_text_round_trips_through_json_body(spark, tokens):
    body = json.dumps([{"token": token} for token in tokens])
    assert evaluate(
        spark, "string", [body], lambda text: decode_items(text, "token")["token"]
    ) == [tokens]


def test_only_complete_arrays_of_objects_are_decoded(spark):
    malformed = [
        '{"token":"a"}',
        '[{"token":"a"}',
        "[{}] x",
        "[{}]]",
        "[{}],[{}]",
        "[{'token':'a'}]",
        "[null]",
        "[1]",
        "",
    ]
    decoded = evaluate(
        spark,
        "string",
        ['[{"token":"a\x01\n"}]', *malformed],
        lambda body: decode_items(body, "token"),
    )
    assert decoded == [[("a\x01\n",)], *[None] * len(malformed)]
