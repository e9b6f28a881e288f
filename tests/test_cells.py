"""Cell, key, date and header parsing."""

from __future__ import annotations

import datetime as dt

from strata.functions.cells import clean_key, is_blank, is_count, is_padded_count, parse_count, parse_iso_date
from strata.functions.headers import day_layout, header_date


def test_parse_count_accepts_only_plain_integers(spark):
    cases = {
        "812": 812,
        " 812": 812,
        "812 ": 812,
        "-7": -7,
        "007": 7,
        "12.0": None,
        "1,234": None,
        "n/a": None,
        "NA": None,
        "-": None,
        "?": None,
        "null": None,
        "": None,
        "+5": None,
        "1e3": None,
        "5 5": None,
        # Digits outside the bigint range give NULL rather than an error.
        "99999999999999999999": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "c string")
    got = {r.c: r.v for r in df.select("c", parse_count("c").alias("v")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_cell_classes(spark):
    df = spark.createDataFrame([(" 12",), ("12",), ("  ",), (None,), ("x",)], "c string")
    rows = df.select("c", is_blank("c").alias("b"), is_count("c").alias("n"), is_padded_count("c").alias("p")).collect()
    got = {r.c: (r.b, r.n, r.p) for r in rows}
    assert got[" 12"] == (False, True, True)
    assert got["12"] == (False, True, False)
    assert got["  "] == (True, False, False)
    assert got[None] == (True, False, False)
    assert got["x"] == (False, False, False)


def test_clean_key_trims_and_nulls_empty(spark):
    df = spark.createDataFrame([(" Aland ",), ("",), ("   ",), (None,), ("Ölmö",)], "k string")
    got = [r.v for r in df.select(clean_key("k").alias("v")).collect()]
    assert got == ["Aland", None, None, None, "Ölmö"]


def test_parse_iso_date_is_strict(spark):
    cases = {
        "2023-01-05": dt.date(2023, 1, 5),
        " 2020-03-24": dt.date(2020, 3, 24),
        "2024-02-29": dt.date(2024, 2, 29),
        "2023-02-30": None,
        "2021-13-01": None,
        "2023-3-5": None,
        "31.12.2022": None,
        "2023-06-12T00:00:00": None,
        "0000-01-01": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r.c: r.d for r in df.select("c", parse_iso_date("c").alias("d")).collect()}
    assert got == cases


def test_day_headers():
    assert header_date("d_2020_01_22") == dt.date(2020, 1, 22)
    assert header_date("d_2021_02_30") is None
    assert header_date("d_2021_2_3") is None
    assert header_date("lat") is None
    layout = day_layout(["province_state", "country_region", "lat", "lon", "d_2020_12_31", "note", "d_2020_12_30"])
    assert layout.columns == ("d_2020_12_31", "d_2020_12_30")
    assert layout.other == ("province_state", "country_region", "lat", "lon", "note")
    assert layout.first_day == dt.date(2020, 12, 30)
