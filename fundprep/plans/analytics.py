"""Learned and optimised outputs: ML cleaning stages, style imputation, risk
clusters, return forecasts, policy-constrained weights and the fully typed
fund table.

Models are Spark ML pipelines (distributed fitting, a projection to apply).
Per-investor optimisation runs in grouped ``applyInPandas`` tasks, one
investor's book per group, so a group is as small as one book.
"""

from __future__ import annotations

import math

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, IndexToString, StandardScaler, StringIndexer, \
    VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundprep.functions import numbers as N
from fundprep.operators import constrained, infer, minvar
from fundprep.operators.ml import DecimalParser, ValueMapper
from fundprep.operators.correction import fill_columns
from fundprep.operators.tables import write_table
from fundprep.plans import funds as FS
from fundprep.plans import portfolio as P
from fundprep.plans import quotes as Q
from fundprep.sources.tables import FUND_SHEET_COLUMNS, read_table
from fundprep.workspace import fresh_dir

STYLES = ["Growth", "Blend", "Value"]
FEATURE_COLUMNS = [f"_c{i}" for i in range(13, 28)]
RISK_COLUMNS = [f"_c{i}" for i in range(76, 117, 2)] + [f"_c{i}" for i in range(40, 53, 2)]

# ---------------------------------------------------------------- ML stages


def ml_stages(spark: SparkSession, base: str, model_dir: str) -> DataFrame:
    """Fit a two-stage recipe (recode the style, measure and parse the
    yield) on large funds, save it, reload it and apply it to every row. The
    style dictionary is stored beside the model, as a table."""
    sheets = FS.sheets(spark, base)
    styles = FS.code_maps(spark, base).filter(F.col("map_name") == "style").select("from_value", "to_value")
    write_table(styles, f"{model_dir}_styles")
    pipeline = Pipeline(stages=[
        ValueMapper(inputCol="_c6", outputCol="style", dictionary=f"{model_dir}_styles",
                    onMissing="null"),
        DecimalParser(inputCol="_c38", outputCol="_yield", groupChars="", decimalMark="."),
    ])
    model = pipeline.fit(sheets.filter(F.col("_c7") == "Large"))
    model.write().save(model_dir)
    loaded = PipelineModel.load(model_dir)
    type_name = loaded.stages[-1].type_name()
    out = loaded.transform(sheets)
    return out.select("_c6", "style", "_c38", N.decimal_text("_yield").alias("yield_value"),
                      F.lit(type_name).alias("type_name"))


def ml_stages_job(spark: SparkSession, base: str) -> DataFrame:
    return ml_stages(spark, base, fresh_dir(spark, "ml_stages_model"))


# ---------------------------------------------------------------- style imputation


def style_features(spark: SparkSession, base: str) -> DataFrame:
    """One row per fund code: its master style and the valuation and sector
    features of the row the master chose."""
    master = FS.fund_master_from(spark, base, keep=tuple(FEATURE_COLUMNS))
    feats = [N.parse_signed_double(c).alias(c) for c in FEATURE_COLUMNS]
    return master.select("code", "style", *feats)


def style_model(train: DataFrame) -> PipelineModel:
    imputer = Imputer(inputCols=FEATURE_COLUMNS, outputCols=[f"{c}_f" for c in FEATURE_COLUMNS],
                      strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in FEATURE_COLUMNS],
                                outputCol="features", handleInvalid="keep")
    indexer = StringIndexer(inputCol="style", outputCol="label", stringOrderType="alphabetAsc")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=200,
                                    maxDepth=6, seed=7)
    return Pipeline(stages=[imputer, assembler, indexer, forest]).fit(train)


def _predicted(model: PipelineModel, rows: DataFrame) -> DataFrame:
    labels = model.stages[2].labels
    out = model.transform(rows)
    return IndexToString(inputCol="prediction", outputCol="predicted_style",
                         labels=labels).transform(out)


def style_imputation(spark: SparkSession, base: str, metrics_dir: str | None = None,
                     ) -> tuple[DataFrame, DataFrame]:
    """Train on labelled codes with ``code % 5 != 0``; return predictions
    for funds with no style (and a parsable P/E) and the held-out
    predictions. Holdout accuracy is written to ``metrics_dir``."""
    df = style_features(spark, base)
    labelled = df.filter(F.col("style").isin(STYLES))
    train = labelled.filter(F.col("code") % 5 != 0)
    holdout = labelled.filter(F.col("code") % 5 == 0)
    model = style_model(train)
    missing = df.filter(F.col("style").isNull() & F.col("_c13").isNotNull())
    predictions = _predicted(model, missing).select("code", "predicted_style")
    held = _predicted(model, holdout).select("code", "style", "predicted_style")
    if metrics_dir:
        held.agg(F.count(F.lit(1)).alias("n_holdout"),
                 F.avg((F.col("style") == F.col("predicted_style")).cast("double"))
                 .alias("holdout_accuracy")).write.parquet(metrics_dir)
    return predictions, held


def learned_style_imputation_job(spark: SparkSession, base: str) -> DataFrame:
    predictions, _ = style_imputation(spark, base, fresh_dir(spark, "style_model_metrics"))
    return predictions


# ---------------------------------------------------------------- risk clusters


def fund_risk_clusters(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """K-means on standardised risk measures and trailing returns, one row
    per fund code: ``code``, ``cluster`` and the distance to its centre."""
    master = FS.fund_master_from(spark, base, keep=tuple(RISK_COLUMNS))
    feats = master.select("code", *[N.parse_signed_double(c).alias(c) for c in RISK_COLUMNS])
    imputer = Imputer(inputCols=RISK_COLUMNS, outputCols=[f"{c}_f" for c in RISK_COLUMNS],
                      strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in RISK_COLUMNS], outputCol="raw",
                                handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=11, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[imputer, assembler, scaler, kmeans]).fit(feats)
    centers = [c.tolist() for c in model.stages[-1].clusterCenters()]
    out = model.transform(feats)
    centre = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    arr = vector_to_array("features")
    dist = F.sqrt(F.aggregate(F.zip_with(arr, F.element_at(centre, F.col("cluster") + 1),
                                         lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    return out.select("code", F.col("cluster").cast("int").alias("cluster"),
                      dist.alias("distance"))


def fund_risk_clusters_job(spark: SparkSession, base: str) -> DataFrame:
    return fund_risk_clusters(spark, base)


# ---------------------------------------------------------------- forecast


def return_forecast(closes: DataFrame, horizon: int = 20, half_life: int = 60) -> DataFrame:
    """Forecast of each fund's return over the next ``horizon`` trading days
    from the drift and volatility of all its daily log returns: expected return
    ``exp(h * mean) - 1`` and a one-sigma band. A return weighs half as much as
    one ``half_life`` returns later. A single return gives no band."""
    w = Window.partitionBy("fund_code").orderBy("day")
    close = F.col("close").cast("double")
    logret = F.log(F.try_divide(close, F.lag(close).over(w)))
    df = closes.select("fund_code", "day", logret.alias("r")).filter(F.col("r").isNotNull())
    last = Window.partitionBy("fund_code").orderBy(F.col("day").desc())
    df = df.withColumn("w", F.pow(F.lit(0.5), (F.row_number().over(last) - 1) / half_life))
    wr, total = F.col("w") * F.col("r"), F.sum("w")
    mean = F.sum(wr) / total
    spread = F.greatest(F.sum(wr * F.col("r")) / total - mean * mean, F.lit(0.0))
    unbiased = 1 - F.sum(F.col("w") * F.col("w")) / (total * total)
    agg = df.groupBy("fund_code").agg(
        F.max("day").alias("as_of"), F.count(F.lit(1)).cast("int").alias("n_returns"), mean.alias("mu"),
        F.when(F.count(F.lit(1)) > 1, F.sqrt(F.try_divide(spread, unbiased))).alias("sd"))
    h = float(horizon)
    return agg.select(
        "fund_code", "as_of", "n_returns",
        (F.exp(F.col("mu") * h) - 1).alias("forecast_return"),
        (F.exp(F.col("mu") * h - F.col("sd") * math.sqrt(h)) - 1).alias("low_1sd"),
        (F.exp(F.col("mu") * h + F.col("sd") * math.sqrt(h)) - 1).alias("high_1sd"))


def return_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    return return_forecast(Q.closes_from(spark, base))


# ---------------------------------------------------------------- constrained weights


def policy_constrained_weights(spark: SparkSession, base: str) -> DataFrame:
    """Per investor, the weights closest (least squares) to current holdings
    that keep every current limit: fund bounds and style, size, currency and
    sector exposure bands. ``status`` tells books that can't keep their limits
    from those without a result yet. Each investor's book and limits meet in one
    co-grouped task. Books are small but take long to solve, so their number of
    partitions is fixed: by size, Spark would merge them into a few."""
    held = P.weights_from(spark, base).filter(F.col("weight").isNotNull())
    master = FS.fund_master_from(spark, base)
    sectors = FS.sector_weights_long(FS.sheets(spark, base))
    attrs = master.select(F.col("code").alias("fund_code"), "style", "size", "currency")
    per_sector = sectors.groupBy("code", "sector").agg(
        (F.sum(F.col("weight_pct").cast("double")) / 100.0).alias("fraction"))
    sec = (per_sector.groupBy(F.col("code").alias("fund_code"))
           .agg(F.map_from_entries(F.collect_list(F.struct("sector", "fraction")))
                .alias("sectors")))
    book = (held.join(attrs, "fund_code", "left").join(sec, "fund_code", "left")
            .select("investor_id", "fund_code", "weight", "style", "size", "currency",
                    F.to_json("sectors").alias("sectors")))
    limits = P.limits_in_force(read_table(spark, base, "policy_limits")).select(
        "investor_id", "dimension", "dim_value", "min_weight", "max_weight")
    register_pickle_by_value(constrained)
    register_pickle_by_value(minvar)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    book, limits = (df.repartition(n, "investor_id") for df in (book, limits))
    return (book.groupBy("investor_id").cogroup(limits.groupBy("investor_id"))
            .applyInPandas(constrained.solve_investor, constrained.OUTPUT_SCHEMA))


def policy_constrained_weights_job(spark: SparkSession, base: str) -> DataFrame:
    return policy_constrained_weights(spark, base)


# ---------------------------------------------------------------- typed load


#: What a fund is called and described with, which is never filled: code, name,
#: manager, description and holdings.
IDENTIFYING = ["_c0", "_c1", "_c2", "_c5", "_c39"]


def fund_sheet_typed_load(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Infer every column's type (one aggregate), cast in one projection, fill
    missing numbers and dates with the column's median and missing texts with its
    most frequent value (one more aggregate), count the filled cells of each row
    and write the typed table."""
    sheets = FS.sheets(spark, base)
    types = {r["column_name"]: r["type_name"]
             for r in infer.column_types(sheets, FUND_SHEET_COLUMNS).collect()}
    typed = infer.typed_projection(sheets, types)
    filled = {c: F.col(c) for c in FUND_SHEET_COLUMNS if c not in IDENTIFYING}
    statistics = {c: "mode" if types[c] == "string" else "median" for c in filled}
    out = fill_columns(typed, filled, statistics, *IDENTIFYING)
    return write_table(out.select(*FUND_SHEET_COLUMNS, F.size("filled").alias("n_filled")), out_dir)


def fund_sheet_typed_load_job(spark: SparkSession, base: str) -> DataFrame:
    return fund_sheet_typed_load(spark, base, fresh_dir(spark, "fund_sheets_typed"))

