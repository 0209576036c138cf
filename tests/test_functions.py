"""Column expressions on small rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerocast.functions import (
    aqi_band,
    band_colour,
    display_label,
    floor_hour,
    hour_key_parts,
    parse_coordinate,
    parse_hour_key,
    parse_point_decimal,
    parse_stamp,
    traffic_level,
)
from aerocast.functions.traffic import SUNDAY_ONLY, day_type


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_stamp_accepts_both_forms_and_rejects_junk(spark):
    df = one_col(spark, ["2023-06-24T10:12:54", "2023-06-24T10:12:54.000001", "2023-06-24", "junk", None], "s string")
    got = [r[0] for r in df.select(parse_stamp("s")).collect()]
    assert got[0] == dt.datetime(2023, 6, 24, 10, 12, 54)
    assert got[1] == dt.datetime(2023, 6, 24, 10, 12, 54, 1)
    assert got[2:] == [None, None, None]


def test_floor_hour_is_wall_clock(spark):
    df = one_col(spark, ["2024-03-31T02:30:00.5"], "s string")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        got = df.select(floor_hour(parse_stamp("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2024, 3, 31, 2, 0)


def test_display_label_never_rolls_the_month(spark):
    df = spark.createDataFrame([("2023-06-30T21:15:00", 0), ("2023-06-30T21:15:00", 1)], "s string, step int")
    rows = df.select(display_label(parse_stamp("s"), F.col("step"))).collect()
    assert [r[0] for r in rows] == ["23.00 30/6/2023", "0.00 31/6/2023"]


@pytest.mark.parametrize(
    "value,band", [(50.0, 0), (50.9, 1), (70.0, 1), (100.0, 2), (150.0, 3), (200.0, 4), (200.1, 5), (0.0, 0)]
)
def test_band_cut_points_belong_to_the_lower_band(spark, value, band):
    df = one_col(spark, [value], "v double")
    got = df.select(aqi_band("v").alias("b")).select("b", band_colour("b")).first()
    assert got[0] == band
    assert got[1].startswith("rgb(")


def test_band_of_null_is_null(spark):
    assert one_col(spark, [None], "v double").select(aqi_band("v")).first()[0] is None


def test_traffic_level_unclamped_and_zero_free_flow(spark):
    df = spark.createDataFrame([(50.0, 40.0), (30.0, 40.0), (10.0, 0.0), (None, 40.0)], "cur double, free double")
    got = [r[0] for r in df.select(traffic_level("cur", "free")).collect()]
    assert got[0] == pytest.approx(-0.25)
    assert got[1] == pytest.approx(0.25)
    assert got[2:] == [None, None]


def test_day_type_thursday_quirk_and_sunday_only(spark):
    # 2024-03-07 is a Thursday, 2024-03-09 a Saturday, 2024-03-10 a Sunday.
    df = one_col(spark, ["2024-03-07T10:00:00", "2024-03-09T10:00:00", "2024-03-10T10:00:00"], "s string")
    rows = df.select(day_type(parse_stamp("s")), day_type(parse_stamp("s"), SUNDAY_ONLY)).collect()
    assert [tuple(r) for r in rows] == [
        ("festivo", "feriale"),
        ("feriale", "feriale"),
        ("festivo", "festivo"),
    ]


def test_wind_text_needs_a_decimal_point(spark):
    df = one_col(spark, ["2.4", "3", " 1.5 ", "2,4", "n/d", "", None], "s string")
    got = [r[0] for r in df.select(parse_point_decimal("s")).collect()]
    assert got == [2.4, 3.0, 1.5, None, None, None, None]


def test_coordinates_accept_a_decimal_comma(spark):
    df = one_col(spark, ["45,123", " 9.5 ", "", "abc", None], "s string")
    got = [r[0] for r in df.select(parse_coordinate("s")).collect()]
    assert got == [45.123, 9.5, None, None, None]


def test_hour_key_pads_and_validates(spark):
    df = spark.createDataFrame([("2024-03-05", 5), ("2024-03-05", 24), ("2024-02-30", 1), (None, 3)], "d string, h int")
    valid, text, ts = hour_key_parts(F.col("d"), F.col("h"))
    rows = [tuple(r) for r in df.select(valid, text, ts).collect()]
    assert rows[0] == (True, "2024-03-05:05", dt.datetime(2024, 3, 5, 5))
    assert rows[1] == (False, None, None)
    assert rows[2] == (False, None, None)
    assert rows[3] == (False, None, None)


def test_parse_hour_key(spark):
    df = one_col(spark, ["2024-03-05:13", "2024-03-05:24", "2024-03-05 13", None], "s string")
    got = [r[0] for r in df.select(parse_hour_key("s")).collect()]
    assert got == [dt.datetime(2024, 3, 5, 13), None, None, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_array_helpers_ignore_the_ansi_setting(spark, ansi):
    from aerocast.functions.arrays import last_element, length_or_zero

    df = spark.createDataFrame([([1, 2],), ([],), (None,)], "a array<int>")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = [tuple(r) for r in df.select(length_or_zero("a"), last_element("a")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert rows == [(2, 2), (0, None), (0, None)]
