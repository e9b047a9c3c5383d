"""Declared schemas of the workload's input tables and their readers.

Reading with a declared schema skips inference, fails fast on a changed
feed, and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FUND_SHEET_WIDTH = 118
FUND_SHEET_COLUMNS = [f"_c{i}" for i in range(FUND_SHEET_WIDTH)]

SCHEMAS = {
    "fund_sheets": ", ".join(f"{c} string" for c in FUND_SHEET_COLUMNS),
    "landing_files": "file_id bigint, file_name string, folder string, "
                     "landed_at timestamp_ntz, size_bytes bigint, content binary",
    "fund_quotes": "quote_id bigint, feed_id int, fund_code string, quote_ts string, "
                   "price_text string, volume_text string, currency string, "
                   "received_at timestamp_ntz",
    "feed_formats": "feed_id int, feed_name string, group_chars string, decimal_mark string, "
                    "ts_pattern string, charset string, priority int",
    "code_maps": "map_name string, from_value string, to_value string",
    "investors": "investor_id bigint, display_name string, email string, country_code string, "
                 "risk_class string, base_currency string, created_at timestamp_ntz, "
                 "updated_at timestamp_ntz",
    "profile_facts": "piv_key bigint, piv_name string, piv_values string, record_key string, "
                     "other_attribute1 string",
    "policy_limits": "limit_id bigint, investor_id bigint, dimension string, dim_value string, "
                     "min_weight double, max_weight double, target_weight double, "
                     "valid_from timestamp_ntz, valid_to timestamp_ntz",
    "positions": "position_id bigint, investor_id bigint, fund_code bigint, units double, "
                 "cost_basis double, as_of date, source string, recorded_at timestamp_ntz",
    "instrument_docs": "doc_id bigint, doc_key string, rev int, collection string, body string, "
                       "loaded_at timestamp_ntz",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
