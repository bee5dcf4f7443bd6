import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardwatch.functions import columns as C


def test_parse_amount(spark):
    df = spark.createDataFrame([("1046,40",), ("12,5 RUB",), ("1 046,40",), ("x",), (None,), ("12,34,56",),
                                ("1,005",), ("12345678901234567,00",), ("-",)], "a string")
    got = [r[0] for r in df.select(C.parse_amount("a")).collect()]
    assert got == [Decimal("1046.40"), Decimal("12.50"), Decimal("1046.40"), None, None, None, None, None, None]


def test_parse_file_date_is_strict(spark):
    names = ["passport_blacklist_01032021.xlsx", "notes_2021.txt", "terminals_30022025.xlsx",
             "TRANSACTIONS_05032025.TXT", "transactions_15032025 (copy).txt", "transactions_3103202.txt",
             "~$terminals_02032025.xlsx", "transactions_31032025.txt"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    feed, date = C.classify_file_name("file_name")
    got = {r[0]: (r[1], r[2]) for r in df.select("file_name", feed, date).collect()}
    assert got["passport_blacklist_01032021.xlsx"] == ("passport_blacklist", dt.datetime(2021, 3, 1))
    assert got["transactions_31032025.txt"] == ("transactions", dt.datetime(2025, 3, 31))
    for bad in names[1:7]:
        assert got[bad] == (None, None), bad


def test_parse_time_rejects_impossible_and_malformed(spark):
    df = spark.createDataFrame([("2025-02-30 10:00:00",), ("2025-03-01 25:00:00",), ("31.03.2025 10:15",),
                                ("",), ("2025-03-01 10:00:00",)], "s string")
    got = [r[0] for r in df.select(C.parse_time("s")).collect()]
    assert got == [None, None, None, None, dt.datetime(2025, 3, 1, 10)]


def test_full_name_keeps_trailing_space(spark):
    df = spark.createDataFrame([("Doe", "Sam", None), ("Doe", None, None)],
                               "last_name string, first_name string, patronymic string")
    assert [r[0] for r in df.select(C.full_name()).collect()] == ["Doe Sam ", "Doe  "]


def test_epoch_seconds_has_no_zone(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-30 02:30:00' AS t")
    got = df.select(C.epoch_seconds("t")).first()[0]
    assert got == int((dt.datetime(2025, 3, 30, 2, 30) - dt.datetime(1970, 1, 1)).total_seconds())
