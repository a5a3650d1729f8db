from datetime import datetime
from decimal import Decimal

import pytest

from patronage.functions.parsing import (
    Forms,
    parse_field_sql,
    parse_review_score_sql,
    parse_timestamp_sql,
)
from patronage.sources.schemas import DOUBLE, INT, LONG, MONEY, TEXT, TIME

CASES = {
    "time": (
        parse_timestamp_sql("text"),
        {
            "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
            "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        },
        [
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
            "2024-1-1 00:00:00",
            "2024-01-01",
        ]
        + [
            " 2024-01-01 00:00:00",
            "2024-01-01 00:00:00\n",
            "2024-01-01T00:00:00",
            "0000-01-01 00:00:00",
        ],
    ),
    "score": (
        parse_review_score_sql("text"),
        {"1": 1, " 5 ": 5, "\t2\r\n": 2, "03": 3, "+4": 4},
        ["4.0", "0", "6", "-1", "15", "great", "", "٥", "\u00a05", "9" * 30],
    ),
    "money": (
        parse_field_sql("text", MONEY),
        {
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            " +.5 ": Decimal("0.50"),
            "1e2": 100,
            "5.": 5,
        }
        | {
            "99999999.994": Decimal("99999999.99"),
            "1e-999999999": 0,
            "0e999999999": 0,
            "0.005": Decimal("0.01"),
        },
        ["99999999.995", "1e999999999", "1,5", "NaN", "1d", "\t1", ".", " "],
    ),
    "long": (
        parse_field_sql("text", LONG),
        {" +7 ": 7, str(-(2**63)): -(2**63)},
        ["1.0", str(2**63), "1e3", "1 2"],
    ),
    "int": (parse_field_sql("text", INT), {"007": 7}, [str(2**31)]),
    "padded time": (
        parse_field_sql("text", TIME),
        {" 2024-01-01 00:00:00 ": datetime(2024, 1, 1)},
        ["soon"],
    ),
    "strict time": (
        parse_field_sql("text", TIME, Forms.STRICT),
        {},
        ["2024-01-01 00:00:00.5"],
    ),
    "landed time": (
        parse_field_sql("text", TIME, Forms.LANDED),
        {"2024-01-01 00:00:00.000250": datetime(2024, 1, 1, microsecond=250)},
        ["2024-01-01 00:00:00.", "2024-01-01"],
    ),
    "exported time": (
        parse_field_sql("text", TIME, Forms.EXPORTED),
        {"2024-01-01T10:00": datetime(2024, 1, 1, 10)},
        ["x"],
    ),
    "double": (
        parse_field_sql("text", DOUBLE),
        {" -2.5e1 ": -25.0, "1e999": float("inf")},
        ["NaN", "inf", "1d", " "],
    ),
    "text": (parse_field_sql("text", TEXT), {" 01037 ": " 01037 "}, []),
}


@pytest.mark.parametrize(("sql", "parsed", "junk"), CASES.values(), ids=CASES)
def test_parses_valid_input_and_returns_null_for_invalid_input(
    frame, sql, parsed, junk
):
    expected = parsed | dict.fromkeys([*junk, None])
    input_df = frame("text string", *([text] for text in expected))
    assert dict(input_df.selectExpr("text", sql).collect()) == expected
