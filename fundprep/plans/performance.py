"""Portfolio value and return over time.

An investor's holdings change between snapshots by purchases and sales. The
return of a period therefore compares one book, that of its start, at two dates'
prices. Chained over the periods this gives the growth that the choice of funds
brought, whatever was paid in or out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundprep.operators.asof import asof_values
from fundprep.operators.tables import latest_per_key
from fundprep.plans.prices import stored_corrected_closes
from fundprep.sources.tables import read_table


def dated_units(positions: DataFrame) -> DataFrame:
    """``(investor_id, fund_code, as_of, until, units)``: the units of every
    snapshot, its sources added up, and the date of the next one, which replaces
    it."""
    source = ["investor_id", "fund_code", "as_of", "source"]
    snapshots = (latest_per_key(positions, source, ["recorded_at", "position_id"])
                 .groupBy("investor_id", "fund_code", "as_of").agg(F.sum("units").alias("units")))
    until = F.lead("as_of").over(Window.partitionBy("investor_id", "fund_code").orderBy("as_of"))
    return snapshots.withColumn("until", until)


def books_over_time(positions: DataFrame) -> DataFrame:
    """``(investor_id, as_of, next_as_of, fund_code, units)``: each investor's
    book on each of its snapshot dates. A fund stays in the book with the units of
    its latest snapshot until a later one replaces them. ``next_as_of`` is the
    investor's following date."""
    dates = positions.groupBy("investor_id").agg(F.sort_array(F.collect_set("as_of")).alias("dates"))
    held = dated_units(positions).join(dates, "investor_id")
    in_force = lambda d: (d >= F.col("as_of")) & (F.col("until").isNull() | (d < F.col("until")))
    first = F.array_position("dates", F.col("as_of")).cast("int")
    held = held.select("investor_id", "fund_code", "units", "dates", first.alias("first"),
                       F.filter("dates", in_force).alias("held_on"))
    held = held.select("investor_id", "fund_code", "units", "dates", "first", F.posexplode("held_on").alias("i", "as_of"))
    return held.select("investor_id", "as_of", F.get("dates", F.col("first") + F.col("i")).alias("next_as_of"),
                       "fund_code", "units")


def return_history(positions: DataFrame, closes: DataFrame) -> DataFrame:
    """One row per investor and snapshot date: the book's market value, the
    return since the date before, and the growth of all returns so far. Funds
    without a close for a date are left out of its value and of the next return.

    Closes are looked up once for each fund and date, not for each holding."""
    books = books_over_time(positions)
    dates = positions.select("investor_id", "as_of").distinct()
    priced = asof_values(books, closes, "fund_code", "as_of", "day", ["close"]).select("fund_code", "as_of", "close")
    later = priced.select("fund_code", F.col("as_of").alias("next_as_of"), F.col("close").alias("next_close"))
    valued = books.join(priced, ["fund_code", "as_of"]).filter(F.col("close").isNotNull()) \
        .join(later, ["fund_code", "next_as_of"], "left")
    totals = valued.groupBy("investor_id", "as_of").agg(
        F.sum(F.col("units") * F.col("close")).alias("market_value"),
        F.sum(F.col("units") * F.col("next_close")).alias("_next_value"))
    by_date = Window.partitionBy("investor_id").orderBy("as_of")
    before, after = F.lag("market_value").over(by_date), F.lag("_next_value").over(by_date)
    returns = dates.join(totals, ["investor_id", "as_of"], "left").select(
        "investor_id", "as_of", "market_value", F.when(before > 0, after / before - 1).alias("period_return"))
    growth = F.product(F.coalesce(F.col("period_return") + 1, F.lit(1.0)))
    return returns.withColumn("growth", growth.over(by_date.rowsBetween(Window.unboundedPreceding, 0)))


def portfolio_return_history_job(spark: SparkSession, base: str) -> DataFrame:
    return return_history(read_table(spark, base, "positions"), stored_corrected_closes(spark, base))
