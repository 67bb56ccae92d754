"""Survey columns, numbers and dates on rows made up here, with answers worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statloom.plans import surveys

CELLS = "cell_id long, survey string, geo_id string, period string, column_name string, value_text string"
SPEC = "spec_no long, section string, token string, property string, value string"

RULES = [
    (1, "ignore", "Error", None, None), (2, "ignore", "Total!!Whole name", None, None),
    (3, "measurement", "Median", "stat", "median"), (4, "measurement", "Total!!Homes!!Special", "stat", "whole"), (5, "measurement", "_DEFAULT", "stat", "count"),
    (6, "measurement", "Median", "populationType", "Worker"),
    (7, "population", "_DEFAULT", "populationType", "Person"), (8, "population", "Home", "populationType", "Home"), (9, "population", "Total", "populationType", "Never"),
    (10, "pvs", "female", "sex", "F"), (11, "pvs", "young", "age", "0-17"), (12, "pvs", "baby", "age", "0-5"), (13, "pvs", "baby", None, "lost"), (14, "pvs", "old", "age", None),
    (15, "specialization", "Baby", None, "Young"),
    (16, "denominator", "Percent!!Female", None, "Total!!All"), (17, "denominator", "Percent!!Female", None, "Other"), (18, "denominator", "Percent!!Old", None, "Missing"),
]


def test_later_rules_override_and_special_cases_replace_their_column(spark):
    names = ["Total!!Homes", "Homes!!Female", "Median!!FEMALE", "Total!!Homes!!Special", "People!!Young", "People!!Young!!Baby", "People!!Baby", "Old", "Total!!Error", "Total!!Whole name", "female"]
    columns = spark.createDataFrame([(n,) for n in names * 2], "column_name string")
    found = surveys.define_columns(columns, spark.createDataFrame(RULES, SPEC))
    assert {r["column_name"]: r["definition"] for r in found.collect()} == {
        "Total!!Homes": "populationType=Home;stat=count",
        "Homes!!Female": "populationType=Home;sex=F;stat=count",
        "Median!!FEMALE": "populationType=Worker;sex=F;stat=median",
        "Total!!Homes!!Special": "populationType=Home;stat=whole",
        "People!!Young!!Baby": "age=0-5;populationType=Person;stat=count",
        "People!!Baby": "age=0-5;populationType=Person;stat=count",
        "Old": "populationType=Person;stat=count",
        "female": "populationType=Person;sex=F;stat=count",
    }


@pytest.mark.parametrize("text,number,lower,upper", [
    ("1,204", 1204.0, None, None), (" 70.8% ", 70.8, None, None), ("70.8 (68.4-73.4)", 70.8, 68.4, 73.4), ("0", 0.0, None, None),
    ("(X)", None, None, None), ("-", None, None, None), ("**", None, None, None), ("", None, None, None), (None, None, None, None), ("1e3", None, None, None), ("12 (n/a)", None, None, None),
])
def test_survey_numbers(spark, text, number, lower, upper):
    row = spark.createDataFrame([(text,)], "t string").select(surveys.survey_number(F.col("t")).alias("n")).first()["n"]
    assert tuple(row) == (number, lower, upper)


@pytest.mark.parametrize("text,date", [
    ("2021", "2021"), ("2013-14", "2014-03"), ("1999-00", "2000-03"), ("2013-15", None), ("2014 M11", "2014-11"), ("2014 M13", None), (" July 2013 ", "2013-07"),
    ("JULY 2013", "2013-07"), ("Jul 2013", None), ("1643673600000", "2022-02-01"), ("999999999999", "2001-09-09"), ("12345", None), ("", None), (None, None),
])
def test_survey_dates(spark, text, date):
    assert spark.createDataFrame([(text,)], "t string").select(surveys.survey_date(F.col("t"))).first()[0] == date


def test_percentages_become_counts_and_lose_against_reported_numbers(spark, tmp_path):
    cells = [
        (1, "S", "g", "2020", "Total!!All", "999"), (9, "S", "g", "2020", "Total!!All", "1,000"),
        (2, "S", "g", "2020", "Percent!!Female", "12.5% (10-15)"), (3, "S", "g", "2020", "Percent!!Old", "5"),
        (4, "S", "g", "2021", "Percent!!Female", "150"), (5, "S", "g", "2021", "Total!!All", "(X)"),
        (6, "S", "g", "soon", "Total!!All", "3"), (7, "S", "h", "2020", "Total!!All", "10"), (8, "S", "h", "2020", "Percent!!Female", "50"), (10, "S", "h", "2020", "Female", "4"),
    ]
    spark.createDataFrame(cells, CELLS).write.parquet(str(tmp_path / "survey_cells.parquet"))
    spark.createDataFrame(RULES, SPEC).write.parquet(str(tmp_path / "survey_spec.parquet"))
    shares = surveys.percent_to_count(spark, str(tmp_path)).select("geo_id", "period", "column_name", "percent", "denominator", "count").collect()
    assert sorted(map(tuple, shares), key=str) == [
        ("g", "2020", "Percent!!Female", 12.5, 1000.0, 125.0), ("g", "2020", "Percent!!Old", 5.0, None, None),
        ("g", "2021", "Percent!!Female", 150.0, None, None), ("h", "2020", "Percent!!Female", 50.0, 10.0, 5.0),
    ]
    rows = surveys.import_survey_tables(spark, str(tmp_path)).collect()
    female, every = "populationType=Person;sex=F;stat=count", "populationType=Never;stat=count"
    assert sorted((r["place"], r["date"], r["variable"], r["value"], r["lower"], r["upper"]) for r in rows) == [
        ("g", "2020", every, 1000.0, None, None), ("g", "2020", female, 125.0, 100.0, 150.0), ("h", "2020", every, 10.0, None, None), ("h", "2020", female, 4.0, None, None),
    ]
