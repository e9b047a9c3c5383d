"""What investors own through their funds.

Two funds with different names may hold the same companies. Multiplying portfolio
weights with the funds' own holdings, a sparse matrix product, shows how much of a
portfolio depends on each company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundprep.plans import funds as FS
from fundprep.plans import portfolio as P


def company_key(name: Column) -> Column:
    """A company's name without regard to case and spacing; accents count."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def fund_companies(sheets: DataFrame) -> DataFrame:
    """``(fund_code, company, share)``: the part of each fund, from 0 to 1, that
    lies in a company. Items of one company are added up within a fund, so
    the joins to come carry one row for each."""
    rows = sheets.select(FS.fund_code().alias("code"), "_c1", "_c2", "_c39").filter(F.col("code").isNotNull())
    used = FS.first_sheets(rows, "_c1", "_c2", "_c39").withColumnRenamed("code", "fund_code")
    items = FS.packed_holdings(used, "fund_code").withColumn("company", company_key(F.col("holding")))
    return (items.filter(F.col("weight").isNotNull() & (F.col("company") != ""))
            .groupBy("fund_code", "company").agg((F.sum("weight").cast("double") / 100).alias("share")))


def lookthrough_exposures(held: DataFrame, companies: DataFrame) -> DataFrame:
    """Per investor and company: the share of the portfolio in it through all
    funds, and the number of these funds."""
    held = held.filter(F.col("weight").isNotNull()).select("investor_id", "fund_code", "weight")
    return held.join(companies, "fund_code").groupBy("investor_id", "company").agg(
        F.sum(F.col("weight") * F.col("share")).alias("exposure"), F.count(F.lit(1)).cast("int").alias("n_funds"))


def lookthrough_exposures_job(spark: SparkSession, base: str) -> DataFrame:
    return lookthrough_exposures(P.weights_from(spark, base), fund_companies(FS.sheets(spark, base)))
