"""Fund sheet cleaning: the column steps, recipes and derived fund tables.

Fund sheets arrive as 118 positional text columns. Every job here is a
projection over one scan, plus at most one shuffle where rows are grouped by
fund code. Wide rows are handled in a single ``select`` (never a loop of
``withColumn``), which keeps the plan flat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundprep.functions import numbers as N
from fundprep.functions.dates import iso_date
from fundprep.functions.recode import mapping_from_table, recode, recode_from_table, recode_join
from fundprep.functions.text import contains_digit, squeeze_spaces, title_fold, upper_trim
from fundprep.operators import infer
from fundprep.operators.recipe import Recipe, column_step, run_recipes, run_with_metrics, \
    run_with_snapshots
from fundprep.operators.tables import write_table
from fundprep.sources.tables import FUND_SHEET_COLUMNS, read_table
from fundprep.workspace import fresh_dir

SECTORS = [  # sector weight columns _c17 .. _c27, in column order
    "Basic Materials", "Consumer Cyclical", "Financial Services", "Real Estate",
    "Consumer Defensive", "Healthcare", "Utilities", "Communication Services", "Energy",
    "Industrials", "Technology",
]
SECTOR_COLUMNS = [f"_c{i}" for i in range(17, 28)]

NUMERIC_COLUMNS = (["_c0", "_c9"] + [f"_c{i}" for i in range(11, 28)] + ["_c37", "_c38"]
                   + [f"_c{i}" for i in range(40, 53, 2)] + [f"_c{i}" for i in range(58, 73, 2)]
                   + ["_c74", "_c75"] + [f"_c{i}" for i in range(76, 117, 2)])


def sheets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fund_sheets")


def code_maps(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "code_maps")


def fund_code(col: str = "_c0") -> Column:
    """The fund code: apostrophes deleted, then ASCII digits only, as bigint."""
    return N.parse_digits(col, "'")


def recode_style(df: DataFrame, spark: SparkSession, base: str, col: str, out: str,
                 map_name: str = "style", on_missing: str = "null") -> DataFrame:
    return recode_from_table(df, col, out, code_maps(spark, base), map_name, on_missing)


def fields_array(df: DataFrame, columns=FUND_SHEET_COLUMNS) -> Column:
    return F.array(*[F.col(c) for c in columns])


# ---------------------------------------------------------------- column jobs


def contains_digit_job(spark: SparkSession, base: str) -> DataFrame:
    return sheets(spark, base).select(F.col("_c1").alias("name"),
                                      contains_digit("_c1").alias("has_digit"))


def title_fold_job(spark: SparkSession, base: str) -> DataFrame:
    return sheets(spark, base).select(F.col("_c1").alias("name"),
                                      title_fold("_c1", cap_length=3).alias("folded"))


def value_map_job(spark: SparkSession, base: str, on_missing: str = "error") -> DataFrame:
    """Recode style through the style dictionary; by default an unmapped
    value fails the job and names the value."""
    df = sheets(spark, base).select("_c6")
    return recode_style(df, spark, base, "_c6", "style", on_missing=on_missing)


def select_rename_drop_job(spark: SparkSession, base: str) -> DataFrame:
    """Export shape: ``content`` from ``_c9`` and an integer ``id`` from the
    raw code, which itself is dropped."""
    return sheets(spark, base).select(F.col("_c9").alias("content"),
                                      N.truncate_to_int("_c0").alias("id"))


def cast_int_job(spark: SparkSession, base: str) -> DataFrame:
    limits = read_table(spark, base, "policy_limits")
    return (limits.filter(F.col("dimension") == "fund")
            .select("limit_id", "dim_value", N.truncate_to_int("dim_value").alias("fund_id")))


def decimal_fixed_job(spark: SparkSession, base: str) -> DataFrame:
    return sheets(spark, base).select(
        "_c37", N.parse_decimal("_c37", 18, 1, group_chars="'", mark=".").alias("net_assets"))


def decimal_inferred_job(spark: SparkSession, base: str) -> DataFrame:
    """Measure the narrowest decimal type of ``_c38`` (one aggregate), then
    parse every value into it and print it with exactly its scale."""
    df = sheets(spark, base).select("_c38")
    df = df.withColumn("_norm", N.normalize_number("_c38", "", "."))
    p, s, _ = infer.measure_shape(df, "_norm")
    type_name = f"decimal({p},{s})"
    return df.select("_c38", F.lit(type_name).alias("type_name"),
                     N.decimal_text(N.to_decimal("_norm", p, s)).alias("value"))


def decimal_multi_job(spark: SparkSession, base: str) -> DataFrame:
    return infer.decimal_shapes(sheets(spark, base), NUMERIC_COLUMNS, signed=True)


def auto_schema_job(spark: SparkSession, base: str) -> DataFrame:
    return infer.column_types(sheets(spark, base), FUND_SHEET_COLUMNS)


def derive_column_job(spark: SparkSession, base: str) -> DataFrame:
    """Step 1 replaces ``_c8`` in place (trimmed, upper-cased); step 2
    appends ``yield_pct`` parsed from ``_c38``."""
    recipe = Recipe([
        column_step("currency", "_c8", lambda: upper_trim("_c8"), input_col="_c8"),
        column_step("yield", "yield_pct",
                    lambda grouping, mark: N.parse_decimal("_c38", 3, 2, grouping, mark),
                    input_col="_c38", grouping="", mark="."),
    ])
    df = run_recipes(sheets(spark, base), [recipe])
    return df.select(fields_array(df, df.columns[:len(FUND_SHEET_COLUMNS)]).alias("fields"),
                     "yield_pct")


# ---------------------------------------------------------------- recipes


def _style_step(spark: SparkSession, base: str, name: str = "style"):
    maps = code_maps(spark, base)
    mapping = mapping_from_table(maps, "style")
    if mapping is not None:
        return column_step(name, "style", lambda: recode("_c6", mapping, "null"),
                           input_col="_c6")
    from fundprep.operators.recipe import Step

    def join_step(df: DataFrame) -> DataFrame:
        return recode_join(df, "_c6", "style", maps.filter(F.col("map_name") == "style"), "null")

    return Step(name, join_step, input_col="_c6", output_col="style")


def recipe_apply_job(spark: SparkSession, base: str) -> DataFrame:
    recipe = Recipe([
        column_step("fold", "name", lambda cap_length: title_fold("_c1", cap_length),
                    input_col="_c1", cap_length=3),
        column_step("squeeze", "name", lambda: squeeze_spaces("name"), input_col="name"),
        _style_step(spark, base),
    ])
    return run_recipes(sheets(spark, base), [recipe]).select("_c1", "name", "style")


def recipe_priority_job(spark: SparkSession, base: str) -> DataFrame:
    a = Recipe([column_step("trim_currency", "currency", lambda: F.trim("_c8"))], priority=2)
    b = Recipe([column_step("upper_currency", "currency", lambda: F.upper("currency"))],
               priority=1)
    c = Recipe([column_step("label", "label", lambda: F.trim("_c1"))], priority=2)
    df = sheets(spark, base).select("_c1", "_c8")
    return run_recipes(df, [a, b, c]).select("_c8", "currency", "label")


def price_recipe() -> Recipe:
    """Parse ``price_text`` into decimal(18,4); built-in format: apostrophe
    grouping and a point as mark."""
    return Recipe([column_step(
        "price", "price",
        lambda grouping, mark: N.parse_decimal("price_text", 18, 4, grouping, mark),
        input_col="price_text", grouping="'", mark=".")])


def recipe_override_job(spark: SparkSession, base: str) -> DataFrame:
    """The price recipe run with another feed's number format passed as two
    per-run setting maps; the recipe's own settings stay as they were."""
    quotes = read_table(spark, base, "fund_quotes").filter(F.col("feed_id") == 2)
    df = run_recipes(quotes.select("quote_id", "price_text"), [price_recipe()],
                     overrides=[{"mark": ","}, {"grouping": "."}])
    return df.select("quote_id", "price_text", "price")


def _metric_steps(spark: SparkSession, base: str) -> Recipe:
    return Recipe([
        _style_step(spark, base),
        column_step("code", "code", lambda: N.parse_decimal("_c0", 10, 4, "'", "."),
                    input_col="_c0"),
        column_step("yield", "yield", lambda: N.parse_decimal("_c38", 3, 2, "'", "."),
                    input_col="_c38"),
    ])


def step_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows, non-NULL inputs and non-NULL outputs after every step, filled
    by observations during one pass over the data."""
    df, observed = run_with_metrics(sheets(spark, base), [_metric_steps(spark, base)])
    df.write.format("noop").mode("overwrite").save()
    rows = [(i, step.name, obs.get["n_rows"], obs.get["n_in"], obs.get["n_out"])
            for i, (step, obs) in enumerate(observed, start=1)]
    return spark.createDataFrame(
        rows, "step_no int, step_name string, n_rows bigint, n_in bigint, n_out bigint")


def step_snapshots_job(spark: SparkSession, base: str) -> DataFrame:
    return step_snapshots(spark, base, fresh_dir(spark, "step_snapshots"))


def step_snapshots(spark: SparkSession, base: str, run_dir: str) -> DataFrame:
    """Snapshot A after the style step, snapshot B after the code step; the
    run continues from each stored copy. Called again with the ``run_dir`` of a
    failed run, it goes on from that run's last snapshot."""
    recipe = Recipe([
        _style_step(spark, base),
        column_step("code", "code", lambda: N.parse_decimal("_c0", 10, 4, "'", "."),
                    input_col="_c0"),
    ])
    df = sheets(spark, base).select("_c0", "_c6")
    out = run_with_snapshots(df, [recipe], {"style": f"{run_dir}/A", "code": f"{run_dir}/B"})
    return out.select("_c0", "_c6", "style", "code")


# ---------------------------------------------------------------- statistics


def auto_correct(df: DataFrame, text_col: str, number_col: str) -> DataFrame:
    """Fill missing values with a column statistic and flag each fill.

    Text: trimmed, NULL or empty filled with the most frequent trimmed
    non-empty value (lowest on a tie). Number: signed text parsed as double,
    NULL filled with the mean. The statistics are one aggregate (one small
    row to the driver); the fill is a projection.
    """
    trimmed = F.nullif(F.trim(text_col), F.lit(""))
    number = N.parse_signed_double(number_col)
    stats = df.agg(F.mode(trimmed, True).alias("mode"), F.avg(number).alias("mean")).first()
    fill_text = F.lit(stats["mode"]).cast("string")
    fill_num = F.lit(stats["mean"]).cast("double")
    text_missing = trimmed.isNull() & F.lit(stats["mode"] is not None)
    num_missing = number.isNull() & F.lit(stats["mean"] is not None)
    return df.select(
        "*",
        F.when(trimmed.isNull(), fill_text).otherwise(F.trim(text_col)).alias("_filled_text"),
        text_missing.alias("_text_filled"),
        F.coalesce(number, fill_num).alias("_filled_num"),
        num_missing.alias("_num_filled"))


def auto_correct_job(spark: SparkSession, base: str) -> DataFrame:
    df = auto_correct(sheets(spark, base).select("_c0", "_c6", "_c13"), "_c6", "_c13")
    return df.select("_c0", F.col("_filled_text").alias("style"),
                     F.col("_text_filled").alias("style_filled"),
                     F.col("_filled_num").alias("pe"), F.col("_num_filled").alias("pe_filled"))


# ---------------------------------------------------------------- fund tables


def distinct_rows(df: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of every row of ``df``, rows that repeat in all their columns
    counted once. A digest stands for the whole row in the shuffle."""
    row = F.md5(F.to_json(F.struct(*df.columns)))
    return df.select(*columns, row.alias("_row")).dropDuplicates().drop("_row")


def packed_holdings(df: DataFrame, key: str) -> DataFrame:
    """One row per packed top holding of ``_c39``: ``name: weight`` items split on
    ", " and cut at the last ": "."""
    df = df.select(key, "_c39").filter(F.col("_c39").isNotNull() & (F.col("_c39") != ""))
    items = df.select(key, F.posexplode(F.split("_c39", ", ", -1)).alias("pos", "item"))
    has_sep = F.col("item").contains(": ")
    name = F.regexp_extract("item", r"(?s)\A(.*): (.*)\z", 1)
    weight = F.regexp_extract("item", r"(?s)\A(.*): (.*)\z", 2)
    return items.select(
        key, (F.col("pos") + 1).cast("int").alias("position"),
        F.when(has_sep, F.trim(name)).otherwise(F.trim("item")).alias("holding"),
        F.when(has_sep, F.when(weight.rlike(N.UNSIGNED_PATTERN),
                               weight.try_cast("decimal(5,2)"))).alias("weight"))


def holdings_explode_job(spark: SparkSession, base: str) -> DataFrame:
    return packed_holdings(distinct_rows(sheets(spark, base), "_c0", "_c39"), "_c0").withColumnRenamed("_c0", "fund_code_text")


def sector_weights_long(df: DataFrame) -> DataFrame:
    """Unpivot the eleven sector columns: one row per fund code and sector
    with a value."""
    df = distinct_rows(df, fund_code().alias("code"), *SECTOR_COLUMNS)
    df = df.filter(F.col("code").isNotNull())
    stack = ", ".join(f"'{s}', {c}" for s, c in zip(SECTORS, SECTOR_COLUMNS))
    long = df.selectExpr("code", f"stack({len(SECTORS)}, {stack}) as (sector, raw)")
    return (long.filter(F.col("raw").isNotNull())
            .select("code", "sector",
                    N.parse_signed_decimal("raw", 5, 2).alias("weight_pct")))


def sector_weights_long_job(spark: SparkSession, base: str) -> DataFrame:
    return sector_weights_long(sheets(spark, base))


def first_sheets(df: DataFrame, *order: str) -> DataFrame:
    """One row per ``code``: the one with the smallest values of ``order``,
    compared left to right, NULLs last."""
    w = Window.partitionBy("code").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def fund_master(sheet_rows: DataFrame, maps: DataFrame, keep=("_c37",)) -> DataFrame:
    """One clean row per fund code. Among a code's rows the smallest name
    (NULL last), then smallest manager, is used; ``n_rows`` counts them.
    Style and size are recoded through their dictionaries; a missing style
    or size stays NULL (so it can be learned later), an unmapped one is NULL.

    One shuffle on the code; the choice is a window over each code's rows.
    """
    base_cols = ["_c1", "_c2", "_c3", "_c6", "_c7", "_c8"]
    df = sheet_rows.select(fund_code().alias("code"), *base_cols,
                           *[c for c in keep if c not in base_cols]).filter(
        F.col("code").isNotNull())
    df = first_sheets(df.withColumn("n_rows", F.count(F.lit(1)).over(Window.partitionBy("code"))), "_c1", "_c2")
    style_map = mapping_from_table(maps, "style")
    size_map = mapping_from_table(maps, "size")
    if style_map is not None and size_map is not None:
        df = df.withColumn("style", recode("_c6", style_map, "null", null_entry=False)) \
               .withColumn("size", recode("_c7", size_map, "null", null_entry=False))
    else:
        df = recode_from_table(df, "_c6", "style", maps.filter(F.col("from_value").isNotNull()),
                               "style", "null")
        df = recode_from_table(df, "_c7", "size", maps.filter(F.col("from_value").isNotNull()),
                               "size", "null")
    return df.select("code", squeeze_spaces("_c1").alias("name"), "style", "size",
                     upper_trim("_c8").alias("currency"), iso_date("_c3").alias("inception"),
                     F.col("n_rows").cast("int").alias("n_rows"),
                     *[c for c in keep if c not in base_cols])


MASTER_COLUMNS = ["code", "name", "style", "size", "currency", "inception", "n_rows"]


def fund_master_from(spark: SparkSession, base: str, keep=("_c37",)) -> DataFrame:
    return fund_master(sheets(spark, base), code_maps(spark, base), keep)


def fund_master_job(spark: SparkSession, base: str) -> DataFrame:
    """Build and write the fund master table; returns the written table."""
    master = fund_master_from(spark, base)
    return write_table(master, fresh_dir(spark, "fund_master")).select(*MASTER_COLUMNS)


def style_size_summary_job(spark: SparkSession, base: str) -> DataFrame:
    master = fund_master_from(spark, base)
    assets = N.parse_decimal("_c37", 18, 1, "'", ".")
    return (master.withColumn("_assets", assets)
            .groupBy("style", "size")
            .agg(F.count(F.lit(1)).alias("n_funds"),
                 F.sum("_assets").cast("decimal(28,1)").alias("total_net_assets"),
                 F.count_if(F.col("_assets").isNull()).alias("n_missing_assets")))


def fund_sheet_checks(df: DataFrame, styles: DataFrame) -> DataFrame:
    """Add ``reason`` (first failing check) and ``n_failed`` to each row.
    ``styles`` holds the known styles in ``from_value``; a NULL style is known
    if it has an entry."""
    known = styles.select(F.col("from_value").alias("_style")).distinct().withColumn("_known", F.lit(True))
    df = df.join(known, F.col("_c6").eqNullSafe(F.col("_style")), "left")
    digits = F.translate("_c0", "'", "").rlike(r"\A[0-9]+\z")
    code_bad = ~F.coalesce(digits, F.lit(False))
    date_bad = iso_date("_c3").isNull()
    style_bad = F.col("_known").isNull()
    reason = (F.when(code_bad, F.lit("code")).when(date_bad, F.lit("date"))
              .when(style_bad, F.lit("style")))
    n_failed = code_bad.cast("int") + date_bad.cast("int") + style_bad.cast("int")
    return df.withColumns({"reason": reason, "n_failed": n_failed}).drop("_style", "_known")


def fund_sheet_quarantine_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows failing a check go to quarantine with the first failing check;
    passing rows go to the clean table. Returns the quarantine table."""
    checked = fund_sheet_checks(sheets(spark, base), code_maps(spark, base).filter("map_name = 'style'"))
    root = fresh_dir(spark, "fund_sheet_quarantine")
    checked.filter(F.col("reason").isNull()).drop("reason", "n_failed") \
        .write.parquet(f"{root}/clean")
    bad = write_table(checked.filter(F.col("reason").isNotNull())
                      .select("_c0", "_c1", "reason", "n_failed"), f"{root}/quarantine")
    return bad


def preview_job(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest investor id, in id order (a top-k,
    not a full sort)."""
    inv = read_table(spark, base, "investors").select("investor_id", "display_name")
    return inv.orderBy("investor_id").limit(n)


# The same results stated in SQL (DuckDB dialect, input tables as views by name), used by the
# tests to check the jobs above.
SELECT_RENAME_DROP_SQL = """
SELECT _c9 AS content,
       CASE WHEN regexp_full_match(_c0, '[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(regexp_extract(_c0, '^[0-9]+') AS INTEGER) END AS id
FROM fund_sheets
"""

CAST_INT_SQL = """
SELECT limit_id, dim_value,
       CASE WHEN regexp_full_match(dim_value, '[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(regexp_extract(dim_value, '^[0-9]+') AS INTEGER) END AS fund_id
FROM policy_limits WHERE dimension = 'fund'
"""

DECIMAL_FIXED_SQL = """
SELECT _c37,
       CASE WHEN regexp_full_match(replace(_c37, '''', ''), '([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN TRY_CAST(replace(_c37, '''', '') AS DECIMAL(18,1)) END AS net_assets
FROM fund_sheets
"""

FUND_MASTER_SQL = """
WITH coded AS (
  SELECT *, CASE WHEN regexp_full_match(replace(_c0, '''', ''), '[0-9]+')
                 THEN TRY_CAST(replace(_c0, '''', '') AS BIGINT) END AS code
  FROM fund_sheets),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY _c1 ASC NULLS LAST,
                                                       _c2 ASC NULLS LAST) AS rn,
            count(*) OVER (PARTITION BY code) AS n
  FROM coded WHERE code IS NOT NULL),
style AS (SELECT from_value, to_value FROM code_maps WHERE map_name = 'style'),
size AS (SELECT from_value, to_value FROM code_maps WHERE map_name = 'size')
SELECT r.code, trim(regexp_replace(r._c1, ' +', ' ', 'g')) AS name,
       (SELECT to_value FROM style s WHERE s.from_value = r._c6) AS style,
       (SELECT to_value FROM size z WHERE z.from_value = r._c7) AS size,
       upper(trim(r._c8)) AS currency,
       CASE WHEN regexp_full_match(r._c3, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(r._c3 AS DATE) END AS inception,
       CAST(r.n AS INTEGER) AS n_rows
FROM ranked r WHERE rn = 1
"""
