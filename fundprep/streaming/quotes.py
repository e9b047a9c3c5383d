"""Structured Streaming over the quote feed.

Every query reads the feed with a declared schema and writes through
``foreachBatch`` into a versioned table with a keyed, order-aware upsert:
a row replaces the stored one only if it wins by the table's order. That
merge is idempotent, so a micro-batch replayed after a failure, or a restart
from the checkpoint, neither loses nor repeats rows, whatever the order and
size of the batches. Progress lives in the query's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundprep.operators.feeds import FeedFormats
from fundprep.operators.tables import latest_per_key, read_current, upsert_versioned
from fundprep.plans import quotes as Q
from fundprep.sources.tables import SCHEMAS

LATE_AFTER_HOURS = 24
CLOSE_AFTER_DAYS = 2


def read_quote_stream(spark: SparkSession, source: str, max_files: int | None = None,
                      ) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["fund_quotes"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def upsert_sink(table_dir: str, keys: list[str], order: list[str],
                prepare: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each prepared batch into the
    table at ``table_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = latest_per_key(prepare(batch), keys, order)
        upsert_versioned(batch.sparkSession, rows, table_dir, keys, order)

    return write


def start(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- quote table


def quote_table_sink(formats: FeedFormats, table_dir: str):
    """Add each batch to the quote table, as the batch load does: what can't be
    parsed goes to the quarantine, and a replayed batch changes nothing."""

    def write(batch: DataFrame, batch_id: int) -> None:
        Q.load_quote_feed(batch.sparkSession, batch, formats, table_dir)

    return write


def start_quote_load(spark: SparkSession, source: str, formats: FeedFormats, table_dir: str,
                     checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    return start(read_quote_stream(spark, source, max_files), quote_table_sink(formats, table_dir), checkpoint)


def quote_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return Q.stored_quotes(spark, table_dir)


# ---------------------------------------------------------------- latest prices

LATEST_ORDER = ["quote_ts", "priority", "received_at", "quote_id"]


def start_latest_prices(spark: SparkSession, source: str, formats: FeedFormats,
                        table_dir: str, checkpoint: str, max_files: int | None = None,
                        ) -> StreamingQuery:
    """Each fund's most recent price: greatest quote time, then the feed of
    highest priority, then the latest correction of that quote."""

    def prepare(batch: DataFrame) -> DataFrame:
        rows = Q.typed_quotes(Q.parse_quotes(batch, formats))
        return formats.with_priority(rows)

    sink = upsert_sink(table_dir, ["fund_code"], LATEST_ORDER, prepare)
    return start(read_quote_stream(spark, source, max_files), sink, checkpoint)


def latest_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_current(spark, table_dir).select("fund_code", "quote_ts", "feed_id", "price")


# ---------------------------------------------------------------- late quotes


def start_late_quotes(spark: SparkSession, source: str, formats: FeedFormats, table_dir: str,
                      checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Quotes received more than a day after their quote time, once per
    message id."""

    def prepare(batch: DataFrame) -> DataFrame:
        df = formats.prepare(batch)
        df = df.withColumn("quote_time", formats.per_feed(
            lambda f: Q.parse_local_timestamp("quote_ts", f.ts_pattern)))
        df = formats.finish(df).filter(F.col("quote_time").isNotNull())
        delay = F.timestamp_diff("MICROSECOND", F.col("quote_time"),
                                 F.col("received_at")) / 3.6e9
        return (df.withColumn("delay_hours", delay)
                .filter(F.col("delay_hours") > LATE_AFTER_HOURS)
                .select("quote_id", "feed_id", "fund_code", "quote_time", "received_at",
                        "delay_hours"))

    sink = upsert_sink(table_dir, ["quote_id"], ["received_at"], prepare)
    return start(read_quote_stream(spark, source, max_files), sink, checkpoint)


def late_quotes(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_current(spark, table_dir)


# ---------------------------------------------------------------- daily volume


def start_daily_volume(spark: SparkSession, source: str, formats: FeedFormats, table_dir: str,
                       checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Count quotes and add up their volumes by fund, feed and day, once per
    message id, and write each day to ``table_dir`` when it closes, two days after
    its end. Only then can no counted quote follow, as quotes received later don't
    count. Spark's watermark closes the days and forgets their message ids; the
    file sink writes each of them once, across restarts.

    Time in the stream advances with the days quoted, so quotes should arrive about
    in the order of receipt. A quote dated after its own receipt advances it no
    further than that."""
    p = Q.parse_quotes(read_quote_stream(spark, source, max_files), formats)
    day = F.to_date("ts")
    after = lambda d: F.date_add(d, 1 + CLOSE_AFTER_DAYS)
    counted = (p.filter(F.col("code_digits").isNotNull() & F.col("ts").isNotNull())
               .filter(F.col("received_at") <= after(day).cast("timestamp_ntz"))
               .select("quote_id", F.col("code_digits").alias("fund_code"), "feed_id", day.alias("day"), "volume",
                       F.least(after(day), after(F.to_date("received_at"))).cast("timestamp").alias("closes_at")))
    days = (counted.withWatermark("closes_at", f"{CLOSE_AFTER_DAYS + 1} days")
            .dropDuplicates(["quote_id", "closes_at"])
            .groupBy("closes_at", "fund_code", "feed_id", "day")
            .agg(F.count(F.lit(1)).alias("n_quotes"), F.sum("volume").alias("total_volume")))
    return (days.writeStream.format("parquet").outputMode("append").option("path", table_dir)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


VOLUME_SCHEMA = ("closes_at timestamp, fund_code bigint, feed_id int, day date, n_quotes bigint, "
                 "total_volume bigint")


def closed_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """The days that the stream has closed so far."""
    return spark.read.schema(VOLUME_SCHEMA).parquet(table_dir)


def open_days(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The days that were still open when the stream stopped, from its state."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.*", F.col("value.count").alias("n_quotes"), F.col("value.sum").alias("total_volume"))


def daily_volume(spark: SparkSession, table_dir: str, checkpoint: str) -> DataFrame:
    """Per fund, feed and day: counted quotes, summed whole volumes, and whether
    the day is ``closed``."""
    days = closed_days(spark, table_dir).withColumn("closed", F.lit(True)).unionByName(
        open_days(spark, checkpoint).withColumn("closed", F.lit(False)))
    return days.groupBy("fund_code", "feed_id", "day").agg(
        F.sum("n_quotes").alias("n_quotes"), F.sum("total_volume").alias("total_volume"), F.every("closed").alias("closed"))
