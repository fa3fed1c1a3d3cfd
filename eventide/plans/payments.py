"""Jobs that load transit card payments into the ``pay_card`` table.

``pay_card`` has sixteen columns, bound by name. The append job keeps every
row (re-sent copies and corrections too); the merge job keeps, per payment
id, only the version with the latest ``modify_time``. Targets are Parquet
table folders by default; ``eventide.sinks.tables.append_jdbc`` writes the
same rows into a database table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import new_work_dir
from eventide.sinks.tables import append_table, merge_latest, read_latest
from eventide.sources.tables import CARD_PAYMENTS, read_table

# Column order of the pay_card table.
PAY_CARD_COLUMNS = [
    "id",
    "line_name",
    "bus_no",
    "card_no",
    "card_kind",
    "discount_amount",
    "txn_amount",
    "txn_price",
    "txn_date",
    "txn_type",
    "txn_kind",
    "run_date",
    "create_time",
    "modify_time",
    "org_name",
    "parent_org_name",
]


def load_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CARD_PAYMENTS)


def card_payment_sink_job(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append every card payment row to ``pay_card``, columns bound by name; returns the table."""
    table_dir = table_dir or new_work_dir(spark, "pay_card")
    append_table(load_payments(spark, base_dir), table_dir, PAY_CARD_COLUMNS)
    return spark.read.parquet(table_dir).select(*PAY_CARD_COLUMNS)


def card_payment_latest_by_id(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert card payments into ``pay_card`` by id, keeping each payment's latest version."""
    table_dir = table_dir or new_work_dir(spark, "pay_card_latest")
    merge_latest(load_payments(spark, base_dir).select(*PAY_CARD_COLUMNS), table_dir, ["id"], "modify_time")
    return read_latest(spark, table_dir).select(*PAY_CARD_COLUMNS)


def card_payment_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments, distinct cards, amount and discount per day, bus line and transaction type, from each payment's latest version."""
    latest = card_payment_latest_by_id(spark, base_dir)
    return latest.groupBy("run_date", "line_name", "txn_type").agg(
        F.count("*").alias("payments"),
        F.count_distinct("card_no").alias("cards"),
        F.sum("txn_amount").cast("decimal(22,2)").alias("amount"),
        F.coalesce(F.sum("discount_amount"), F.lit(0)).cast("decimal(22,2)").alias("discount"),
    )


# --- reference SQL (DuckDB, tables registered as views under their names) ----------

CARD_PAYMENT_SINK_JOB_SQL = r"""
SELECT id, line_name, bus_no, card_no, card_kind, discount_amount, txn_amount, txn_price, txn_date, txn_type,
       txn_kind, run_date, create_time, modify_time, org_name, parent_org_name
FROM card_payments
"""

CARD_PAYMENT_LATEST_BY_ID_SQL = r"""
SELECT DISTINCT id, line_name, bus_no, card_no, card_kind, discount_amount, txn_amount, txn_price, txn_date, txn_type,
       txn_kind, run_date, create_time, modify_time, org_name, parent_org_name
FROM card_payments
QUALIFY modify_time = max(modify_time) OVER (PARTITION BY id)
"""

CARD_PAYMENT_DAILY_TOTALS_SQL = "WITH latest AS (" + CARD_PAYMENT_LATEST_BY_ID_SQL + r""")
SELECT run_date, line_name, txn_type, count(*) AS payments, count(DISTINCT card_no) AS cards,
       sum(txn_amount)::DECIMAL(22, 2) AS amount, coalesce(sum(discount_amount), 0)::DECIMAL(22, 2) AS discount
FROM latest GROUP BY run_date, line_name, txn_type
"""
