"""Column expressions: missing-value tokens, names, dates, rounding, areas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from grantlens.functions import (
    NULL_TOKENS,
    assignee_name,
    floored_ratio,
    full_name,
    null_if_token,
    parse_date,
    round_half_even,
    safe_share,
    short_label,
    technology_area,
)
from grantlens.functions.text import null_if_token_sql


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_null_tokens_exact_and_case_sensitive(spark):
    for tok in NULL_TOKENS:
        assert one(spark, null_if_token, tok) is None
    for keep in ["na", " NA", "Nan", "NULL ", "nil", "US", "0"]:
        assert one(spark, null_if_token, keep) == keep


def test_sql_built_token_check_matches(spark):
    # made-up tokens with a quote and a backslash, to exercise the quoting
    tokens = ("it's", "a\\b", "NA")
    df = spark.createDataFrame([("it's",), ("a\\b",), ("NA",), ("x",), (None,)], "v string")
    got = [r[0] for r in df.select(null_if_token_sql("v", tokens)).collect()]
    assert got == [None, None, None, "x", None]
    assert [r[0] for r in df.select(null_if_token(F.col("v"), tokens)).collect()] == got


def test_full_name_strips_unicode_space(spark):
    df = spark.createDataFrame(
        [("Ada", None), (None, None), (" Zoë", "Kent　"), ("  ", " "), ("Jo  Ann", "Lee")],
        "f string, l string",
    )
    got = [r[0] for r in df.select(full_name(F.col("f"), F.col("l"))).collect()]
    assert got == ["Ada", None, "Zoë Kent", None, "Jo  Ann Lee"]


def test_assignee_name_prefers_organisation_verbatim(spark):
    df = spark.createDataFrame(
        [("Acme Corp ", "Ann", "Lee"), (None, "Ann", "Lee"), (None, None, None), (None, "", "")],
        "o string, f string, l string",
    )
    got = [r[0] for r in df.select(assignee_name(F.col("o"), F.col("f"), F.col("l"))).collect()]
    assert got == ["Acme Corp ", "Ann Lee", None, None]


def test_parse_date(spark):
    cases = {
        "2001-05-01": dt.date(2001, 5, 1),
        "2001-5-1": dt.date(2001, 5, 1),
        "2001-02-29": None,
        "1975-00-00": None,
        "1074-08-14": None,
        "0000-00-00": None,
        "2001/05/01": None,
        "2001-05-01T00:00:00": None,
        " 2001-05-01": None,
        "unknown": None,
        "1677-09-22": dt.date(1677, 9, 22),
        "2262-04-12": None,
    }
    for text, expected in cases.items():
        assert one(spark, parse_date, text) == expected, text


def test_round_half_even_on_scaled_value(spark):
    df = spark.createDataFrame([(53, 8), (51, 40), (50, 0), (1, 3)], "a long, b long")
    got = [r[0] for r in df.select(round_half_even(floored_ratio(F.col("a"), F.col("b")), 2)).collect()]
    assert got == [6.62, 1.27, 50.0, 0.33]


def test_safe_share_zero_total(spark):
    df = spark.createDataFrame([(3, 0), (1, 4)], "v long, t long")
    assert [r[0] for r in df.select(safe_share(F.col("v"), F.col("t"))).collect()] == [0.0, 0.25]


def test_technology_area(spark):
    got = {s: one(spark, technology_area, s) for s in ["A", "H", "Y", "Z", "g", None]}
    assert got == {"A": "Human Necessities", "H": "Electricity", "Y": "Emerging Technologies",
                   "Z": "Other", "g": "Other", None: "Other"}


def test_short_label(spark):
    assert one(spark, lambda c: short_label(c, 5), "Abcdefgh") == "Abcde"
    assert one(spark, lambda c: short_label(c, 5), "") == "Unknown"
    assert one(spark, lambda c: short_label(c, 5), None) == "Unknown"
