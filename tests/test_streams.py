"""Daily volumes from a stream of quotes made up here."""

import datetime as dt

from pyspark.sql import functions as F

from fundprep.operators.feeds import FeedFormats
from fundprep.sources.tables import SCHEMAS
from fundprep.streaming import quotes as S

FORMATS = [(1, "close", "'", ".", "yyyy-MM-dd HH:mm:ss", "utf-8", 5)]


def quote(i, day, volume="10", later=0.0, code="1'000"):
    at = dt.datetime(2024, 1, day, 16)
    return i, 1, code, f"{at:%Y-%m-%d %H:%M:%S}", "1.0", volume, "USD", at + dt.timedelta(days=later)


def test_closed_days_are_written_once_and_their_ids_forgotten(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    formats = FeedFormats(spark.createDataFrame(FORMATS, SCHEMAS["feed_formats"]))

    def run(number, rows):
        spark.createDataFrame(rows, SCHEMAS["fund_quotes"]).coalesce(1).write.parquet(f"{source}/b{number}")
        S.start_daily_volume(spark, f"{source}/*", formats, table, checkpoint).awaitTermination()
        closed = [(r["day"].day, r["n_quotes"], r["total_volume"]) for r in S.closed_days(spark, table).orderBy("day").collect()]
        still = [(r["day"].day, r["n_quotes"], r["total_volume"]) for r in S.open_days(spark, checkpoint).orderBy("day").collect()]
        ids = spark.read.format("statestore").option("operatorId", 1).load(checkpoint).select("key.quote_id")
        return closed, still, {r[0] for r in ids.collect()}

    first = [quote(1, 2), quote(1, 2), quote(2, 2, "x"), quote(3, 3, None), quote(4, 2, later=3), quote(5, 2, code="abc")]
    assert run(1, first) == ([], [(2, 2, 10), (3, 1, None)], {1, 2, 3})
    # Received on the last day that counts; one of the old messages comes again.
    assert run(2, [quote(1, 2), quote(6, 2, "1'005", later=2), quote(7, 4)]) == ([], [(2, 3, 1015), (3, 1, None), (4, 1, 10)], {1, 2, 3, 6, 7})
    assert run(3, [quote(8, 6)]) == ([(2, 3, 1015), (3, 1, None)], [(4, 1, 10), (6, 1, 10)], {7, 8})
    closed, still, ids = run(4, [quote(9, 20), quote(8, 6)])
    assert closed == [(2, 3, 1015), (3, 1, None), (4, 1, 10), (6, 1, 10)] and still == [(20, 1, 10)] and ids == {9}
    days = S.daily_volume(spark, table, checkpoint)
    assert days.count() == 5 and days.filter(~F.col("closed")).first()["day"] == dt.date(2024, 1, 20)
