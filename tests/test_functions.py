"""Scalar rules: member hash, last name, calendar attributes."""

import datetime as dt

from pyspark.sql import functions as F

from starspark.functions.calendar import calendar_columns
from starspark.functions.hashing import hash_payload, row_hash, utf16_length
from starspark.functions.text import last_name

# (key, attributes, expected payload, expected digest)
HASH_VECTORS = [
    (1, ["Alpha", "Retail"], "1|5:Alpha|6:Retail", "789c1c7635a042f740709601e94bdeef3efe2caa54360d11b218d7d55a055748"),
    (1, ["Alpha ", "Retail"], "1|5:Alpha |6:Retail", "3becef8ac94750098641dbbc7bd8a14a4b38dc0e29e20ab0ec0c48d5190a046f"),
    (1, [None, "Retail"], "1|:|6:Retail", "9806b97e80ab3c4c07e42c87a968c6d66257e4b04b5ac6d69441b3b01bca21e1"),
    (1, ["", "Retail"], "1|0:|6:Retail", "36217eb1e26dadc224d65a7fa3626c3adfe6c13c52a3e86e0526751d8f52908c"),
    (1, ["a|b", "c"], "1|3:a|b|1:c", "05e918fa92d265cfd900f5bcc3cdaf1fde060a1d26515975e3648241f34a997f"),
    (1, ["a", "b|c"], "1|1:a|3:b|c", "7cc48cb7f65d9aedf76797bd5fb6507867d9f52618545c1bc7af80a902f3ff37"),
    (10, ["Ada Berg"], "10|8:Ada Berg", "928870c47736f3ef1afbdde9494952e5f3b5ad097555458ebdc652b31d187f3e"),
    (100, ["Mug"], "100|3:Mug", "758ffd4ebce8e71bd01ad2415aebdf8f0cb366cdbdb0fbe1a6a75ba465eb3bb0"),
    (1, ["Åsa"], "1|3:Åsa", "4434ff48447c64ce25c3146b0da00376b396f22fa45591e458e48875a43fef8b"),
]


def test_hash_vectors(spark):
    for key, attrs, payload, digest in HASH_VECTORS:
        cols = [f"a{i}" for i in range(len(attrs))]
        df = spark.createDataFrame([(key, *attrs)], ", ".join(["k long"] + [f"{c} string" for c in cols]))
        got = df.select(hash_payload("k", cols).alias("p"), row_hash("k", cols).alias("h")).first()
        assert (got.p, got.h) == (payload, digest)


def test_utf16_length_counts_code_units_and_ignores_trailing_spaces(spark):
    df = spark.createDataFrame([("abc  ",), ("  ab",), ("é",), ("\U0001F600",), (None,), ("",)], "s string")
    assert [r[0] for r in df.select(utf16_length("s")).collect()] == [3, 4, 2, 2, None, 0]


def test_last_name(spark):
    df = spark.createDataFrame([("A B C",), ("Solo",), ("Trail ",), (" Lead",), ("",)], "n string")
    assert [r[0] for r in df.select(last_name("n")).collect()] == ["C", None, "", "Lead", None]


def test_calendar_vectors(spark):
    dates = [dt.date(2012, 1, 1), dt.date(2012, 1, 2), dt.date(2012, 12, 31), dt.date(2013, 12, 31),
             dt.date(2016, 1, 1), dt.date(2016, 2, 29)]
    df = spark.createDataFrame([(d,) for d in dates], "date date").select(*calendar_columns("date"))
    got = [(r.weekday, r.weekday_name, r.week) for r in df.orderBy("date").collect()]
    assert got == [(7, "söndag", 1), (1, "måndag", 2), (1, "måndag", 54), (2, "tisdag", 53), (5, "fredag", 1),
                   (1, "måndag", 10)]
    r = df.filter(F.col("date") == F.lit(dt.date(2016, 2, 29))).first()
    assert (r.date_key, r.year, r.month, r.month_name, r.day, r.quarter_number, r.quarter_name) == (
        20160229, 2016, 2, "februari", 29, 1, "Q1")
