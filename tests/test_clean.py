"""The cleaning step on made-up records that show each rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rosterlens.operators.clean import clean_employees, select_by_type, select_columns
from rosterlens.schema import CLEAN_COLUMNS, RECORD_SCHEMA


@pytest.fixture(scope="module")
def raw(spark):
    # Made-up raw records for the test: (name, sex, state, performance, pay, reason, manager).
    rows = [
        ("Reed, Ana", "F", "MA", "Fully Meets", 20.0, None, None),
        ("A, B, C", "M", "NC", "PIP", float("nan"), "hours", "Jo Lee"),
        ("Reed,Ana", "X", "ZZ", "Unrated", None, None, None),
        (None, "F ", "ma", "fully meets", 8.0, "unhappy", None),
        (" Lead, Blank", None, " TX", None, 31.25, None, "Mo Ito"),
    ]
    base = spark.createDataFrame(rows, "Employee_Name string, Sex string, State string, PerformanceScore string, "
                                       "PayRate double, TermReason string, ManagerName string")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA.fields if f.name not in base.columns]
    return base.select("*", *others).select(RECORD_SCHEMA.fieldNames())


def test_clean_rules(raw):
    out = clean_employees(raw)
    assert out.columns == CLEAN_COLUMNS
    got = [tuple(r) for r in out.select("Employee_Name", "Sex", "State", "PerformanceScore", "PayRate",
                                        "TermReason", "ManagerName").collect()]
    assert got == [
        ("Ana Reed", "Female", "Massachusetts", 3, 20.0, "Unknown", "No Manager"),
        ("C B A", "Male", "North Carolina", 2, None, "hours", "Jo Lee"),
        ("Reed,Ana", "X", None, None, None, "Unknown", "No Manager"),
        (None, "F ", None, None, 8.0, "unhappy", "No Manager"),
        ("Blank  Lead", None, None, None, 31.25, "Unknown", "Mo Ito"),
    ]


def test_select_helpers(raw):
    assert select_columns(raw, ["EmpID", "Nope"], ignore_missing=True).columns == ["EmpID"]
    with pytest.raises(ValueError):
        select_columns(raw, ["Nope"])
    assert select_columns(raw, drop=["Zip"]).columns == [c for c in raw.columns if c != "Zip"]
    numeric = select_by_type(clean_employees(raw), "numeric", exclude=["EmpID"]).columns
    assert numeric == ["PayRate", "PerformanceScore", "EngagementSurvey", "EmpSatisfaction", "SpecialProjectsCount"]


def test_individual_steps_match_the_whole_preparation(raw):
    from rosterlens.operators.clean import (
        encode_performance, expand_state, fill_defaults, recode_sex, reorder_names,
    )

    stepwise = expand_state(encode_performance(reorder_names(recode_sex(fill_defaults(raw)))))
    cols = ["Employee_Name", "Sex", "State", "PerformanceScore", "TermReason", "ManagerName"]
    assert [tuple(r) for r in stepwise.select(cols).collect()] == [tuple(r) for r in clean_employees(raw).select(cols).collect()]


def test_parse_dates_accepts_iso_then_us(spark):
    from rosterlens.operators.clean import parse_dates

    # Made-up date texts for the test, including impossible and placeholder ones.
    texts = [("2019-01-05",), ("1/5/2019",), ("12/31/2020",), ("2019-13-40",), ("00/00/0000",), ("N/A",), (None,)]
    got = [r.d for r in parse_dates(spark.createDataFrame(texts, "d string"), ["d"]).collect()]
    assert [str(v) if v else None for v in got] == ["2019-01-05", "2019-01-05", "2020-12-31", None, None, None, None]
