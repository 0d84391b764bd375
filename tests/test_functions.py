"""Tests for column expressions. The padded and misspelled values are synthetic test data."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, parse_json
from pyspark.sql.types import VariantType

from tests.support import create_df, collect_rows
from touchline.functions import football, json_values, text, times
from touchline.session import session_settings

CASES = {
    "clean_text": (
        text.clean_text,
        {
            " NaN ": None,
            "\t": None,
            "null": None,
            "NONE": None,
            "\xa0a b\n": "a b",
            "NA": "NA",
            None: None,
        },
    ),
    "tidy_id": (
        text.tidy_id,
        {" nan": None, "": None, "null": "null", "None": "None", "\tM-1 ": "M-1"},
    ),
    "comparable": (
        text.comparable,
        {
            " 2024.0 ": "2024",
            "+007": "7",
            "-3.00": "-3",
            "-0.0": "0",
            "100": "100",
            "2.5": "2.5",
            "1D": "1D",
            "2F": "2F",
            "12345678901234567891.0": "12345678901234567891",
            " ": None,
        },
    ),
    "canonical_status": (
        football.canonical_status,
        {
            " ft ": "FINISHED",
            "TIMED": "SCHEDULED",
            "1H": "LIVE",
            "POSTPONED": "POSTPONED",
            "CANC": "CANCELLED",
            "mystery": "UNKNOWN",
            None: "UNKNOWN",
        },
    ),
    "stage_of_label": (
        football.stage_of_label,
        {
            "Group B - 2": "GROUP_STAGE",
            "GROUP B": "GROUP_STAGE",
            "Round of 16": "ROUND_OF_16",
            None: None,
        },
    ),
    "group_of_label": (
        football.group_of_label,
        {
            "Group B - 2": "B",
            "Group Stage - 1": "Stage",
            "GROUP B": "GROUP B",
            "Group - 3": None,
            "Final": None,
        },
    ),
    "first_year": (
        times.first_year,
        {"Cup 2018/2019": 2018, "x119984": 1998, "1899": None, None: None},
    ),
    "parse_date": (
        times.parse_date,
        {
            "2020-02-29": date(2020, 2, 29),
            "2021-02-29": None,
            "2020-2-9": None,
            "2020-02-09\n": None,
            "": None,
        },
    ),
    "parse_instant": (
        times.parse_instant,
        {
            "2026-03-01T10:00:00Z": datetime(2026, 3, 1, 10, tzinfo=UTC),
            "2026-03-01T00:30:00+02:00": datetime(2026, 2, 28, 22, 30, tzinfo=UTC),
            "2026-03-01T10:00:00": None,
            "2026-03-01T24:00:00Z": None,
            "2026-03-01T23:59:60Z": None,
            "2026-03-01T10:00:00+02:75": None,
            "2026-03-01": None,
        },
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name, ansi):
    expression, cases = CASES[name]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_df(spark, "value string", [(value,) for value in cases])
        assert (
            dict(collect_rows(df.select("value", expression("value").alias("result"))))
            == cases
        )


def test_canonical_status_uses_first_recognized_code(spark):
    df = create_df(
        spark,
        "short string, long string",
        [("mystery", "Match Finished"), ("HT", "Match Finished")],
    )
    assert collect_rows(df.select(football.canonical_status("short", "long"))) == [
        "FINISHED",
        "LIVE",
    ]


def test_event_type_mapping_depends_on_detail(spark):
    cases = {
        ("Goal", "Missed Penalty"): "GOAL_SCORED",
        ("card", "Red card"): "RED_CARD",
        ("Card", "Second Yellow"): None,
        ("subst", None): "SUBSTITUTION",
        ("subst", "Substitution 1"): None,
        (None, None): None,
    }
    df = create_df(spark, "type string, detail string", cases)
    assert collect_rows(
        df.select(football.in_match_event_type("type", "detail"))
    ) == list(cases.values())


def test_timestamps_are_formatted_in_utc(spark):
    df = create_df(
        spark, "at timestamp", [(datetime(2025, 12, 31, 23, 30, tzinfo=UTC),)]
    )
    formatted_df = df.select(
        times.utc_month("at"), times.format_utc(col("at"), "yyyyMMddHHmm")
    )
    assert collect_rows(formatted_df) == [("2025-12", "202512312330")]


def test_quoted_text_round_trips_as_sql_literal(spark):
    special_chars = "it's a \\ 'test' ${user.name}"
    assert collect_rows(spark.range(1).selectExpr(text.quoted(special_chars))) == [
        special_chars
    ]


def test_json_validation_requires_single_complete_value(spark):
    valid = ['{"a": 1}', " [1] ", "null", "7"]
    invalid = [
        "",
        " ",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}}',
        '1, "b": 2',
        "{'a': 1}",
        "NaN",
        "<p>",
    ]
    invalid += [
        '1],"z":[1',
        '1],"_closed":true} junk',
        "1}} junk",
        '1},"_members":{"a":2',
        '1,"a',
    ]
    parsed_df = json_values.with_parsed_json(
        create_df(spark, "body string", zip(valid + invalid)), "body", VariantType()
    )
    assert collect_rows(parsed_df.filter("is_json"), "body") == valid


def test_variant_getters_return_null_on_type_mismatch(spark):
    cases = {
        "2": ("2", 2),
        '" 2\\t"': (" 2\t", 2),
        "2.7": (None, 2),
        "-2.7": (None, -2),
        '"2.7"': ("2.7", None),
        '"-"': ("-", None),
        "99999999999": ("99999999999", None),
        "true": (None, None),
        "null": (None, None),
        "[2]": (None, None),
        "{}": (None, None),
    }
    variant_df = create_df(spark, "body string", zip(cases)).select(
        parse_json("body").alias("item")
    )
    extracted_df = variant_df.select(
        json_values.get_variant_text("item", "$"),
        json_values.get_variant_integer("item", "$"),
    )
    assert collect_rows(extracted_df) == list(cases.values())


def test_comparable_skips_regex_for_plain_labels_and_normalizes_others(spark, capsys):
    expected = {
        "CUP-1": "CUP-1",
        "CUP\u3000": "CUP",
        "\x85A": "A",
        "A b\t": "A b",
        "é": "é",
        "9.0": "9",
        ".0": "0",
    }
    normalized_df = (
        create_df(spark, "label string", zip(expected))
        .repartition(1)
        .checkpoint()
        .select(text.comparable("label"))
    )
    assert sorted(collect_rows(normalized_df)) == sorted(expected.values())
    normalized_df.explain()
    plan = capsys.readouterr().out
    assert 0 <= plan.find("THEN label#") < plan.find("RLIKE")
