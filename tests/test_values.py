"""Value, date, name and quantity expressions on small made-up rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from statloom.functions.names import match_key_text, pascal_text
from statloom.functions.nodes import quantity_name, quantity_parts
from statloom.functions.values import parse_value_text, split_annotated


def test_parse_value_text(spark):
    rows = [("1,234",), (" 12 ",), ("31.4 u",), (":",), ("(X)",), ("",), (None,), ("abc",), ("12.0",), ("-",), ("1.5e3",)]
    df = spark.createDataFrame(rows, "t string").select("t", parse_value_text(F.col("t")).alias("p"))
    got = {r["t"]: (r["p"]["value"], r["p"]["reason"]) for r in df.collect()}
    assert got["1,234"] == (1234.0, None)
    assert got[" 12 "] == (12.0, None)
    assert got["31.4 u"] == (31.4, None)
    assert got[":"] == (None, "missing")
    assert got["(X)"] == (None, "missing")
    assert got[""] == (None, "missing")
    assert got[None] == (None, "missing")
    assert got["abc"] == (None, "unparseable")
    assert got["-"] == (None, "missing")
    assert got["1.5e3"] == (1500.0, None)


def test_split_annotated(spark):
    rows = [("31.4 u",), ("44.1",), (": ",), ("5.4 bu",), ("x",), ("6.2d",)]
    df = spark.createDataFrame(rows, "t string").select("t", split_annotated(F.col("t")).alias("p"))
    got = {r["t"]: (r["p"]["number"], r["p"]["flag"]) for r in df.collect()}
    assert got == {
        "31.4 u": (31.4, "u"),
        "44.1": (44.1, None),
        ": ": (None, None),
        "5.4 bu": (5.4, "bu"),
        "x": (None, None),
        "6.2d": (6.2, "d"),
    }


def test_match_keys_ignore_case_accents_and_punctuation():
    assert match_key_text("  Saint-Étienne, Loire ") == "saint etienne loire"
    assert match_key_text("SAINT ETIENNE  LOIRE!") == "saint etienne loire"
    assert pascal_text("saint etienne loire") == "SaintEtienneLoire"
    assert match_key_text(None) is None


def test_quantity_names(spark):
    rows = [("[25 34 Years]",), ("[Years 25 34]",), ("[- 5 Years]",), ("[65 - Years]",), ("[1990 - Date]",),
            ("[- 1950 Date]",), ("[10 Years]",), ("[- - Years]",)]
    df = spark.createDataFrame(rows, "v string").select("v", quantity_name(quantity_parts(F.col("v"))).alias("n"))
    got = {r["v"]: r["n"] for r in df.collect()}
    assert got == {
        "[25 34 Years]": "25To34Years",
        "[Years 25 34]": "25To34Years",
        "[- 5 Years]": "5OrLessYears",
        "[65 - Years]": "65OrMoreYears",
        "[1990 - Date]": "1990OrLaterDate",
        "[- 1950 Date]": "1950OrEarlierDate",
        "[10 Years]": None,
        "[- - Years]": None,
    }


def test_staged_quantity_parts_equal_the_column_rules(spark):
    from statloom.functions import nodes as N

    # Made-up quantity texts: both token orders, open ends, both ends open, non-ranges and junk.
    texts = ["[25 34 Years]", "[Years 18 24]", "[- 5 Years]", "[1990 - Date]", "[- - Years]", "[abc]", "[1 2 3]",
             "[ 10   20 USDollar ]", "[x y z]", "[]"]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    parts = N.quantity_parts(F.col("value"))
    old = df.select("value", parts["lo"].alias("lo"), parts["hi"].alias("hi"), parts["unit"].alias("unit"),
                    N.quantity_name(parts).alias("name"))
    new = N.with_quantity_parts(df, "value").select("value", "lo", "hi", "unit", "name")
    assert sorted(map(tuple, old.collect()), key=str) == sorted(map(tuple, new.collect()), key=str)
    got = {r["value"]: r["name"] for r in new.collect()}
    assert got["[25 34 Years]"] == "25To34Years" and got["[Years 18 24]"] == "18To24Years"
    assert got["[- 5 Years]"] == "5OrLessYears" and got["[1990 - Date]"] == "1990OrLaterDate"
    assert got["[- - Years]"] is None and got["[abc]"] is None
