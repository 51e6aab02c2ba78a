import datetime as dt

from pyspark.sql import functions as F
from wideml.plans.backtest import week_start


def test_weeks_begin_on_sunday_in_utc(spark):
    moments = ["2026-02-28 23:59:59", "2026-03-01 00:00:00", "2026-03-07 23:59:59", "1969-12-31 12:00:00"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        df = spark.createDataFrame([(m + " UTC",) for m in moments], "m string")
        got = [r[0] for r in df.select(week_start(F.col("m").cast("timestamp"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.date(2026, 2, 22), dt.date(2026, 3, 1), dt.date(2026, 3, 1), dt.date(1969, 12, 28)]
