"""The quote feed: parsing every vendor's formats, the typed quote table,
consolidated prices across feeds, daily closes and returns, and feed quality
reports.

Shape of the plans at scale: parsing is a narrow projection (no shuffle);
the quote table is one shuffle on ``(fund_code, feed_id, quote_ts)`` whose
top-1 window gets a map-side group limit; consolidation is one partial hash
aggregate on ``(fund_code, quote_ts)``; daily closes are another. After the
daily reduction a fund has at most one row per calendar day, so per-fund
windows stay small even for the intraday fund that dominates the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundprep.functions import numbers as N
from fundprep.functions.dates import parse_local_timestamp
from fundprep.functions.recode import recode_join
from fundprep.operators.feeds import FeedFormats
from fundprep.operators.tables import computed_once, latest_per_key, month_versions, read_months, upsert_months, write_table
from fundprep.sources.tables import SCHEMAS, read_table
from fundprep.workspace import fresh_dir

PRICE_PRECISION, PRICE_SCALE = 18, 4
QUOTE_KEY = ["fund_code", "feed_id", "quote_ts"]
QUOTE_ORDER = ["received_at", "quote_id"]
QUOTE_SCHEMA = (f"fund_code bigint, feed_id int, quote_ts timestamp_ntz, price decimal({PRICE_PRECISION},{PRICE_SCALE}), "
                "volume bigint, currency string, received_at timestamp_ntz, quote_id bigint")
REFUSED_SCHEMA = f"{SCHEMAS['fund_quotes']}, failed_field string"


def load_formats(spark: SparkSession, base: str) -> FeedFormats:
    return FeedFormats(read_table(spark, base, "feed_formats"))


def with_normalized_price(quotes: DataFrame, formats: FeedFormats,
                          out: str = "normalized") -> DataFrame:
    df = formats.prepare(quotes)
    df = df.withColumn(out, formats.per_feed(
        lambda f: N.normalize_number("price_text", f.group_chars, f.decimal_mark)))
    return formats.finish(df)


def parse_quotes(quotes: DataFrame, formats: FeedFormats) -> DataFrame:
    """Every raw quote with its parsed fields beside it (no rows dropped).

    ``code`` is the trimmed fund code read as a whole number with the feed's
    format; ``code_digits`` the stricter reading (ASCII digits only once the
    grouping characters are gone); ``ts`` the quote time by the feed's
    pattern; ``price`` decimal(18,4) rounded half up; ``volume`` a whole
    number; ``currency_clean`` trimmed and upper-cased.

    Only what differs between feeds is repeated for each of them. Whole parsers for
    every feed would make one method so long that the JVM doesn't compile it.
    """
    df = formats.prepare(quotes)
    per = formats.per_feed
    plain = {"_code": F.trim("fund_code"), "_price": F.col("price_text"), "_volume": F.col("volume_text")}
    df = df.select("*", *[per(lambda f: N.with_point(text, f.group_chars, f.decimal_mark)).cast("string").alias(name)
                          for name, text in plain.items()])
    df = df.select(
        "*",
        N.parse_whole("_code").alias("code"),
        N.parse_digits("_code").alias("code_digits"),
        per(lambda f: parse_local_timestamp("quote_ts", f.ts_pattern)).alias("ts"),
        N.parse_decimal("_price", PRICE_PRECISION, PRICE_SCALE, "").alias("price"),
        N.parse_whole("_volume").alias("volume"),
        F.upper(F.trim("currency")).alias("currency_clean"),
    )
    return formats.finish(df).drop(*plain)


def failing_field(parsed: DataFrame) -> Column:
    return (F.when(F.col("code").isNull(), F.lit("fund_code"))
            .when(F.col("ts").isNull(), F.lit("quote_ts"))
            .when(F.col("price").isNull(), F.lit("price")))


def quarantined_quotes(parsed: DataFrame) -> DataFrame:
    """Raw rows whose fund code, quote time or price does not parse, with
    the first failing field."""
    return (parsed.withColumn("failed_field", failing_field(parsed))
            .filter(F.col("failed_field").isNotNull())
            .select("quote_id", "feed_id", "fund_code", "quote_ts", "price_text",
                    "volume_text", "currency", "received_at", "failed_field"))


def typed_quotes(parsed: DataFrame) -> DataFrame:
    """Parsed rows that carry a fund code, time and price, in table columns."""
    return (computed_once(parsed, "code", "ts", "price")
            .filter(F.col("code").isNotNull() & F.col("ts").isNotNull()
                    & F.col("price").isNotNull())
            .select(F.col("code").alias("fund_code"), "feed_id",
                    F.col("ts").alias("quote_ts"), "price", "volume",
                    F.col("currency_clean").alias("currency"), "received_at", "quote_id"))


def quote_table(parsed: DataFrame) -> DataFrame:
    """One row per fund, feed and quote time: the latest delivery wins
    (latest ``received_at``, then larger ``quote_id``). Re-deliveries
    collapse because they are equal rows."""
    return latest_per_key(typed_quotes(parsed), QUOTE_KEY, QUOTE_ORDER)


def quote_table_from(spark: SparkSession, base: str) -> DataFrame:
    formats = load_formats(spark, base)
    return quote_table(parse_quotes(read_table(spark, base, "fund_quotes"), formats))


def consolidated_prices(quotes: DataFrame, formats: FeedFormats) -> DataFrame:
    """One price per fund and time across feeds: the feed of highest
    priority wins; ``n_feeds`` and ``spread`` describe the disagreement.

    A single partial hash aggregate: the winner is ``max_by`` over a packed
    ``(priority, feed_id)`` long, so no struct ordering or sort is needed.
    """
    df = formats.with_priority(quotes.select("fund_code", "quote_ts", "feed_id", "price"))
    rank = (F.col("priority").cast("long") * F.lit(1 << 32)
            + (F.col("feed_id").cast("long") + F.lit(1 << 31)))
    out = (df.withColumn("_rank", rank)
           .groupBy("fund_code", "quote_ts")
           .agg(F.max_by("price", "_rank").alias("price"),
                F.max("_rank").alias("_best"),
                F.count(F.lit(1)).cast("int").alias("n_feeds"),
                (F.max("price") - F.min("price")).alias("spread")))
    return out.select(
        "fund_code", "quote_ts",
        (F.pmod(F.col("_best"), F.lit(1 << 32)) - F.lit(1 << 31)).cast("int").alias("feed_id"),
        "price", "n_feeds",
        F.col("spread").cast(f"decimal({PRICE_PRECISION},{PRICE_SCALE})").alias("spread"))


def consolidated_from(spark: SparkSession, base: str) -> DataFrame:
    formats = load_formats(spark, base)
    quotes = quote_table(parse_quotes(read_table(spark, base, "fund_quotes"), formats))
    return consolidated_prices(quotes, formats)


def daily_closes(consolidated: DataFrame) -> DataFrame:
    """A fund's close on a calendar date: the price at its latest quote time
    that date."""
    return (consolidated.groupBy("fund_code", F.to_date("quote_ts").alias("day"))
            .agg(F.max_by("price", "quote_ts").alias("close")))


def closes_snapshot(consolidated: DataFrame) -> DataFrame:
    """The daily closes with their quote time and feed, in the shape that runs
    store for all jobs that build on closes."""
    return (consolidated.groupBy("fund_code", F.to_date("quote_ts").alias("day"))
            .agg(F.max_by("price", "quote_ts").alias("close"), F.max("quote_ts").alias("_latest"),
                 F.max_by("feed_id", "quote_ts").alias("feed_id"))
            .select("fund_code", "day", "close", F.col("_latest").alias("quote_ts"), "feed_id"))


def daily_returns(closes: DataFrame) -> DataFrame:
    """Simple return against the previous quoted date, in double precision;
    a fund's first date has none. Gaps are not filled."""
    w = Window.partitionBy("fund_code").orderBy("day")
    df = closes.select(
        "fund_code", "day", "close",
        F.lag("day").over(w).alias("prev_day"),
        F.lag("close").over(w).alias("prev_close"),
    )
    return (df.filter(F.col("prev_day").isNotNull())
            .select("fund_code", "day", "close", "prev_day",
                    (F.try_divide(F.col("close").cast("double"),
                                  F.col("prev_close").cast("double")) - F.lit(1.0)
                     ).alias("ret")))


def closes_from(spark: SparkSession, base: str) -> DataFrame:
    return daily_closes(consolidated_from(spark, base))


def returns_from(spark: SparkSession, base: str) -> DataFrame:
    return daily_returns(closes_from(spark, base))


def stored_closes(spark: SparkSession, base: str) -> DataFrame:
    """The daily closes, written once for all jobs of a run: returns, valuations
    and covariances take this table instead of the raw feed."""
    return write_table(closes_snapshot(consolidated_from(spark, base)), fresh_dir(spark, "daily_closes"))


def stored_returns(spark: SparkSession, base: str) -> DataFrame:
    """The daily returns, written once for jobs that read them several times."""
    return write_table(returns_from(spark, base), fresh_dir(spark, "daily_returns"))


# ---------------------------------------------------------------- jobs


def quote_feed_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Batch load: parse every feed, quarantine unparseable rows with the
    failing field, and upsert the typed rows into the quote table (keyed on
    fund, feed and time). Rerunning the same input leaves the table as it
    was."""
    return load_quote_feed(spark, read_table(spark, base, "fund_quotes"),
                           load_formats(spark, base), fresh_dir(spark, "quote_table"))


def load_quote_feed(spark: SparkSession, raw: DataFrame, formats: FeedFormats,
                    table_dir: str) -> DataFrame:
    """Add raw quotes to the quote table and its quarantine under
    ``table_dir``. They are parsed once, into a copy that fills both."""
    parsed = write_table(parse_quotes(raw, formats), fresh_dir(spark, "parsed_quotes"))
    refused = quarantined_quotes(parsed)
    upsert_months(spark, refused, f"{table_dir}/_quarantine", REFUSED_SCHEMA, refused.columns, ["received_at"],
                  "received_at")
    upsert_months(spark, typed_quotes(parsed), f"{table_dir}/quotes", QUOTE_SCHEMA, QUOTE_KEY, QUOTE_ORDER, "quote_ts")
    return stored_quotes(spark, table_dir)


def stored_quotes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quote table under ``table_dir``."""
    return read_months(spark, f"{table_dir}/quotes", QUOTE_SCHEMA)


def quote_months(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per month of the quote table under ``table_dir``: its quotes, and how many
    loads have written it. A load leaves the files of other months alone."""
    loads = spark.createDataFrame([(month, len(folders)) for month, folders in
                                   month_versions(spark, f"{table_dir}/quotes").items()], "month int, n_batches int")
    month = F.trunc("quote_ts", "month")
    quotes = stored_quotes(spark, table_dir).groupBy(month.alias("quote_month")).agg(F.count(F.lit(1)).alias("n_quotes"))
    return quotes.join(loads, F.year("quote_month") * 100 + F.month("quote_month") == F.col("month")).select(
        "quote_month", "n_quotes", "n_batches")


def refused_quotes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quarantine of the quote table under ``table_dir``."""
    return read_months(spark, f"{table_dir}/_quarantine", REFUSED_SCHEMA)


def consolidated_prices_job(spark: SparkSession, base: str) -> DataFrame:
    return consolidated_from(spark, base)


def closes_snapshot_job(spark: SparkSession, base: str) -> DataFrame:
    return stored_closes(spark, base)


def daily_returns_job(spark: SparkSession, base: str) -> DataFrame:
    return returns_from(spark, base)


def is_numeric_text_job(spark: SparkSession, base: str) -> DataFrame:
    formats = load_formats(spark, base)
    df = formats.prepare(read_table(spark, base, "fund_quotes"))
    df = df.select("quote_id", "feed_id", "price_text", formats.per_feed(
        lambda f: N.is_numeric_text("price_text", f.group_chars, f.decimal_mark)
    ).alias("is_numeric"))
    return formats.finish(df)


def numeric_text_normalize_job(spark: SparkSession, base: str) -> DataFrame:
    formats = load_formats(spark, base)
    df = with_normalized_price(read_table(spark, base, "fund_quotes"), formats)
    return df.select("quote_id", "feed_id", "price_text", "normalized")


def digit_counts_job(spark: SparkSession, base: str) -> DataFrame:
    formats = load_formats(spark, base)
    df = with_normalized_price(read_table(spark, base, "fund_quotes"), formats)
    return df.select("quote_id", "normalized",
                     N.int_digits("normalized").alias("int_digits"),
                     N.frac_digits("normalized").alias("frac_digits"))


def decimal_shape_job(spark: SparkSession, base: str) -> DataFrame:
    """Largest integer and fraction digit counts over the whole feed: one
    partial-then-final aggregate."""
    formats = load_formats(spark, base)
    df = with_normalized_price(read_table(spark, base, "fund_quotes"), formats)
    return df.agg(F.max(N.int_digits("normalized")).cast("int").alias("max_int_digits"),
                  F.max(N.frac_digits("normalized")).cast("int").alias("max_frac_digits"),
                  F.count("normalized").alias("n_values"))


def numeric_parse_quality_job(spark: SparkSession, base: str) -> DataFrame:
    formats = load_formats(spark, base)
    df = formats.prepare(read_table(spark, base, "fund_quotes"))
    ok_price = formats.per_feed(lambda f: N.is_numeric_text("price_text", f.group_chars,
                                                            f.decimal_mark))
    ok_volume = formats.per_feed(lambda f: N.is_numeric_text("volume_text", f.group_chars,
                                                             f.decimal_mark))
    out = df.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("price_text").alias("n_price_text"),
        F.count_if(F.col("price_text").isNotNull() & ~ok_price).alias("n_price_bad"),
        F.count("volume_text").alias("n_volume_text"),
        F.count_if(F.col("volume_text").isNotNull() & ~ok_volume).alias("n_volume_bad"),
    )
    return out.withColumn("bad_share", F.try_divide(F.col("n_price_bad").cast("double"),
                                                    F.col("n_price_text").cast("double")))


def feed_delivery_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Per feed: rows, distinct messages, re-deliveries, corrected
    (fund, time) pairs and late messages.

    Copies share a ``quote_id``, so messages are first reduced to one row
    each (a partial aggregate); every count then reads that reduced table
    instead of running several distinct aggregates over the raw feed.
    """
    formats = load_formats(spark, base)
    raw = formats.prepare(read_table(spark, base, "fund_quotes"))
    quote_time = formats.per_feed(lambda f: parse_local_timestamp("quote_ts", f.ts_pattern))
    late = F.timestamp_diff("MICROSECOND", quote_time, F.col("received_at")) > 24 * 3_600_000_000
    messages = (raw.groupBy("feed_id", "quote_id")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.first("fund_code").alias("fund_code"),
                     F.first("quote_ts").alias("quote_ts"),
                     F.max(F.coalesce(late, F.lit(False)).cast("int")).alias("late")))
    per_feed = messages.groupBy("feed_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("late").cast("long").alias("n_late"))
    corrected = (messages.filter(F.col("fund_code").isNotNull() & F.col("quote_ts").isNotNull())
                 .groupBy("feed_id", "fund_code", "quote_ts").count()
                 .filter(F.col("count") >= 2)
                 .groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_corrected")))
    out = per_feed.join(corrected, "feed_id", "left")
    out = formats.with_name(out)
    return out.select("feed_id", "feed_name", "n_rows", "n_messages",
                      (F.col("n_rows") - F.col("n_messages")).alias("n_redelivered"),
                      F.coalesce("n_corrected", F.lit(0)).cast("long").alias("n_corrected"),
                      "n_late")


def approx_distinct_funds_job(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ distinct fund counts per feed and month (1% relative
    standard deviation): fixed-size sketches merge map-side, so the cost does
    not grow with the number of funds."""
    formats = load_formats(spark, base)
    parsed = parse_quotes(read_table(spark, base, "fund_quotes"), formats)
    return (parsed.filter(F.col("code_digits").isNotNull() & F.col("ts").isNotNull())
            .groupBy("feed_id", F.trunc(F.to_date("ts"), "month").alias("month"))
            .agg(F.approx_count_distinct("code_digits", 0.01).alias("approx_funds")))


def heavy_hitter_funds_job(spark: SparkSession, base: str, min_share: float = 0.01,
                           ) -> DataFrame:
    """Funds carrying at least ``min_share`` of all quote rows.

    Counting per fund is a partial aggregate whose output is one row per
    fund, so the counts are exact at no extra cost; the total comes from the
    same aggregate.
    """
    formats = load_formats(spark, base)
    parsed = parse_quotes(read_table(spark, base, "fund_quotes"), formats)
    per_code = parsed.groupBy("code_digits").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = per_code.select(F.sum("approx_rows")).scalar()
    return (per_code.filter(F.col("code_digits").isNotNull()
                            & (F.col("approx_rows") >= F.lit(min_share) * total))
            .select(F.col("code_digits").alias("fund_code"), "approx_rows",
                    (F.col("approx_rows") / total).alias("share")))


def value_map_join_job(spark: SparkSession, base: str) -> DataFrame:
    """Recode the currency of every quote through the currency lookup with a
    null-safe left join; unmapped values stay as they are."""
    quotes = read_table(spark, base, "fund_quotes").select("quote_id", "currency")
    lookup = read_table(spark, base, "code_maps").filter(F.col("map_name") == "currency")
    return recode_join(quotes, "currency", "currency_code", lookup, on_missing="keep")


def _weekdays_through(day: Column) -> Column:
    """Monday-to-Friday dates from a fixed Monday up to ``day``, shifted so
    that differences count weekdays in a range."""
    k = F.datediff(day, F.lit("1970-01-05").cast("date"))
    return F.floor(k / 7) * 5 + F.least(F.pmod(k, F.lit(7)) + 1, F.lit(5))


def quote_gap_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Per fund, weekdays between its first and last quote without any
    quote. Weekdays in a range are counted arithmetically, so no calendar is
    exploded per fund."""
    quotes = quote_table_from(spark, base)
    days = quotes.select("fund_code", F.to_date("quote_ts").alias("day")).distinct()
    weekday = F.dayofweek("day").between(2, 6)
    per_fund = days.groupBy("fund_code").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.count_if(weekday).alias("_quoted_weekdays"))
    in_range = _weekdays_through(F.col("last_day")) - _weekdays_through(
        F.date_sub("first_day", 1))
    return per_fund.select("fund_code", "first_day", "last_day", "n_days",
                           (in_range - F.col("_quoted_weekdays")).cast("int").alias("n_missing"))


def fund_code_reconcile_job(spark: SparkSession, base: str) -> DataFrame:
    """Funds quoted without a fund sheet, and sheets without quotes."""
    formats = load_formats(spark, base)
    parsed = parse_quotes(read_table(spark, base, "fund_quotes"), formats)
    quoted = (parsed.filter(F.col("code_digits").isNotNull())
              .groupBy(F.col("code_digits").alias("code"))
              .agg(F.count(F.lit(1)).alias("n_quotes")))
    sheets = (read_table(spark, base, "fund_sheets")
              .select(N.parse_digits("_c0", "'").alias("code"))
              .filter(F.col("code").isNotNull()).distinct()
              .withColumn("_sheet", F.lit(True)))
    both = quoted.join(sheets, "code", "full")
    return (both.select("code",
                        F.col("n_quotes").isNotNull().alias("in_quotes"),
                        F.col("_sheet").isNotNull().alias("in_sheets"),
                        F.coalesce("n_quotes", F.lit(0)).alias("n_quotes"))
            .filter(F.col("in_quotes") != F.col("in_sheets")))


# The same results stated in SQL (DuckDB dialect, input tables as views by name), used by the
# tests to check the jobs above.
NUMERIC_PARSE_QUALITY_SQL = """
WITH q AS (
  SELECT q.*, f.group_chars, f.decimal_mark,
         '([0-9]+(' || regexp_escape(f.decimal_mark) || '[0-9]*)?|'
           || regexp_escape(f.decimal_mark) || '[0-9]+)' AS pat
  FROM fund_quotes q LEFT JOIN feed_formats f USING (feed_id))
SELECT feed_id, count(*) AS n_rows, count(price_text) AS n_price_text,
       count(*) FILTER (WHERE price_text IS NOT NULL AND NOT coalesce(
         regexp_full_match(translate(price_text, group_chars, ''), pat), false)) AS n_price_bad,
       count(volume_text) AS n_volume_text,
       count(*) FILTER (WHERE volume_text IS NOT NULL AND NOT coalesce(
         regexp_full_match(translate(volume_text, group_chars, ''), pat), false)) AS n_volume_bad,
       CAST(n_price_bad AS DOUBLE) / NULLIF(n_price_text, 0) AS bad_share
FROM q GROUP BY feed_id
"""

VALUE_MAP_JOIN_SQL = """
SELECT q.quote_id, q.currency,
       CASE WHEN m.map_name IS NOT NULL THEN m.to_value ELSE q.currency END AS currency_code
FROM fund_quotes q
LEFT JOIN (SELECT DISTINCT map_name, from_value, to_value FROM code_maps
           WHERE map_name = 'currency') m
  ON q.currency IS NOT DISTINCT FROM m.from_value
"""

FUND_CODE_RECONCILE_SQL = """
WITH parsed AS (
  SELECT translate(trim(q.fund_code), f.group_chars, '') AS t
  FROM fund_quotes q LEFT JOIN feed_formats f USING (feed_id)),
quoted AS (
  SELECT CAST(t AS BIGINT) AS code, count(*) AS n_quotes FROM parsed
  WHERE regexp_full_match(t, '[0-9]+') GROUP BY 1),
sheets AS (
  SELECT DISTINCT CAST(replace(_c0, '''', '') AS BIGINT) AS code FROM fund_sheets
  WHERE regexp_full_match(replace(_c0, '''', ''), '[0-9]+'))
SELECT coalesce(q.code, s.code) AS code, q.code IS NOT NULL AS in_quotes,
       s.code IS NOT NULL AS in_sheets, coalesce(q.n_quotes, 0) AS n_quotes
FROM quoted q FULL JOIN sheets s ON q.code = s.code
WHERE (q.code IS NULL) <> (s.code IS NULL)
"""
