"""Column functions: parsing edge cases, trimming, labels, formatting and collated grouping."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from trilha.functions import (
    blank_to_null,
    city_state_label,
    format_brl,
    group_key,
    parse_amount,
    parse_date,
    parse_unsigned,
    short_trip_label,
    strict_amount,
    trim_spaces,
)
from trilha.operators.collated import label_groups, merge_spellings, with_group_columns


def one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first().x


@pytest.mark.parametrize("text,expected", [
    ("1.272,97", Decimal("1272.97")),
    ("1272.97", Decimal("127297.00")),
    ("1,005", Decimal("1.01")),
    ("-1,005", Decimal("-1.01")),
    ("-50,00", Decimal("-50.00")),
    (" 5,50 ", Decimal("5.50")),
    ("12x", None),
    ("123.456.789,00", None),
    ("", None),
    ("   ", None),
])
def test_parse_amount(spark, text, expected):
    assert one(spark, text, parse_amount("s")) == expected


@pytest.mark.parametrize("text,expected", [
    ("1/3/2025", datetime.date(2025, 3, 1)),
    ("01/03/2025", datetime.date(2025, 3, 1)),
    ("31/02/2025", None),
    ("01/03/25", None),
    ("01/03/20255", None),
    ("2025-03-01", None),
    ("01/03/2025\n", None),
    ("", None),
])
def test_parse_date(spark, text, expected):
    assert one(spark, text, parse_date("s")) == expected


@pytest.mark.parametrize("text,expected", [
    ("1", 1), ("01", 1), ("+1", None), ("-1", None), ("1.5", None), ("2147483648", None), ("", None), ("5\n", None),
])
def test_parse_unsigned(spark, text, expected):
    assert one(spark, text, parse_unsigned("s")) == expected


def test_strict_amount_fails_on_bad_value(spark):
    df = spark.createDataFrame([("12x",)], "s string").select(strict_amount("s"))
    with pytest.raises(Exception, match="invalid amount"):
        df.collect()


def test_trim_only_ascii_spaces(spark):
    assert one(spark, "  a\t ", trim_spaces("s")) == "a\t"
    assert one(spark, " ", blank_to_null("s")) == " "
    assert one(spark, "  ", blank_to_null("s")) is None
    assert one(spark, "NA", blank_to_null("s")) == "NA"


def test_city_state_label_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("Santos", "SP"), ("Santos", None), (None, "SP")], "c string, u string")
    assert [r.x for r in df.select(city_state_label("c", "u").alias("x")).collect()] == ["Santos/SP", None, None]


def test_short_trip_label_counts_characters(spark):
    df = spark.createDataFrame([("10000000042", "Ministério da Integração Territorial e Mais")], "i string, a string")
    assert df.select(short_trip_label("i", "a").alias("x")).first().x == "000042 (Ministério da Integração Ter)"


@pytest.mark.parametrize("value,expected", [
    (1234.5, "R$ 1.234,50"), (-1234.5, "R$ -1.234,50"), (0.0, "R$ 0,00"), (1234567.891, "R$ 1.234.567,89"),
    (None, None),
])
def test_format_brl(spark, value, expected):
    assert one(spark, value, format_brl("s"), "s double") == expected


def test_group_key_ignores_case_and_accents(spark):
    df = spark.createDataFrame([("São Lucas",), ("SAO LUCAS",), ("sao lucas",), ("Çà Ñõ",), ("straße",)], "k string")
    assert [r.x for r in df.select(group_key("k").alias("x")).collect()] == [
        "sao lucas", "sao lucas", "sao lucas", "ca no", "straße"]


def test_merge_spellings_labels_with_smallest_spelling(spark):
    # Spellings that differ only in case or accents are one group; NULL is its own group.
    df = spark.createDataFrame([("São Lucas", 1), ("SAO LUCAS", 2), ("sao lucas", 3), ("Outra", 4), (None, 5),
                                ("", 6)], "k string, n int")
    got = sorted((r.label, r.total) for r in
                 merge_spellings(df, ["k"], ["label"], [F.sum("n").alias("total")]).collect()
                 if r.label is not None)
    assert got == [("", 6), ("Outra", 4), ("SAO LUCAS", 6)]


def test_label_groups_joins_one_label_per_group(spark):
    rows = spark.createDataFrame([("São Lucas", "t1"), ("SAO LUCAS", "t1"), ("sao lucas", "t2"), ("Outra", "t3")],
                                 "k string, trip string")
    keyed = with_group_columns(rows, ["k"])
    per_group = keyed.groupBy("__group0").agg(F.count_distinct("trip").alias("trips"))
    got = sorted(tuple(r) for r in label_groups(per_group, keyed, ["k"], ["label"]).collect())
    assert got == [(1, "Outra"), (2, "SAO LUCAS")]


def test_checked_broadcast_hints_only_small_sides(spark):
    from trilha.operators.joins import checked_broadcast

    small = spark.range(5)
    assert "broadcast" in checked_broadcast(small, max_rows=10)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in checked_broadcast(small, max_rows=3)._jdf.queryExecution().logical().toString().lower()


def test_group_key_ignores_accents_stored_as_separate_marks(spark):
    from trilha.functions.text import group_key

    row = spark.createDataFrame([("Sa\u0303o", "SÃO")], "a string, b string").select(group_key("a"), group_key("b")).first()
    assert tuple(row) == ("sao", "sao")
