"""Declared schemas of the plant's landed tables and a typed Parquet reader.

Every input is read with its declared ``StructType`` instead of an inferred one,
so a batch job and a stream over the same folder see identical columns, and a
drifted extract fails at the scan rather than deep inside a plan.  Reads are
lazy; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
D, TS = T.DateType(), T.TimestampNTZType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "machines": _schema(("machine", S), ("raw_team", S), ("model", S)),
    "item_master": _schema(
        ("item_id", L), ("item_code", S), ("description", S), ("category", S),
        ("subcategory", S), ("oil_process", S), ("stock_class", S), ("seg1", S),
        ("seg6", S), ("unit_kg", _dec(18, 7))),
    "item_branch": _schema(
        ("item_id", L), ("branch", S), ("process_key", S), ("std_cost", _dec(18, 4)),
        ("material_class", S), ("thread_type", S)),
    "routings": _schema(
        ("item_id", L), ("item_code", S), ("branch", S), ("route_type", S),
        ("op_seq", I), ("work_center", S), ("description", S)),
    "work_reports": _schema(
        ("report_id", L), ("card_no", L), ("report_date", D), ("report_time", S),
        ("branch", S), ("status", S), ("order_type", S), ("item_id", L), ("op_seq", I),
        ("process", S), ("work_center", S), ("machine", S), ("qty", _dec(18, 6)),
        ("report_unit_kg", _dec(18, 6)), ("lot", S), ("raw_code", S)),
    "stock_moves": _schema(
        ("move_id", L), ("move_date", D), ("item_id", L), ("item_code", S), ("branch", S),
        ("doc_type", S), ("order_type", S), ("lot", S), ("raw_team", S),
        ("qty1", _dec(18, 6)), ("qty2", _dec(18, 6))),
    "po_receipts": _schema(
        ("receipt_id", L), ("order_date", D), ("received_date", D), ("company", S),
        ("order_no", L), ("order_type", S), ("line_no", I), ("doc_type", S),
        ("match_type", S), ("branch", S), ("supplier_id", L), ("item_id", L),
        ("item_code", S), ("lot", S), ("uom", S), ("reference", S),
        ("qty", _dec(18, 6)), ("unit_cost", _dec(18, 4))),
    "gl_entries": _schema(
        ("entry_id", L), ("post_date", D), ("branch", S), ("doc_type", S), ("account", S),
        ("subaccount", S), ("amount", _dec(18, 2)), ("memo", S)),
    "portal_users": _schema(("user_id", L), ("user_name", S), ("customer_id", L)),
    "click_log": _schema(
        ("log_id", S), ("user_name", S), ("user_id", L), ("ts", TS), ("action", S),
        ("description", S), ("loaded_at", TS)),
    "web_orders": _schema(
        ("order_id", L), ("customer_id", L), ("order_ts", TS), ("weight_kg", _dec(18, 3))),
    "landed_payloads": _schema(
        ("payload_id", L), ("site", S), ("source", S), ("fetch_date", D),
        ("fetched_at", TS), ("search_no", I), ("page", I), ("body", S)),
    "po_lines": _schema(
        ("company", S), ("order_no", L), ("order_type", S), ("line_no", I), ("team", S)),
    "org": _schema(("pay_team", S), ("team_name", S), ("section", S), ("department", S)),
    "payroll": _schema(
        ("date", D), ("pay_team", S), ("headcount", I), ("wage", _dec(18, 2)), ("pension", _dec(18, 2)),
        ("medical", _dec(18, 2)), ("unemployment", _dec(18, 2)), ("injury", _dec(18, 2)),
        ("housing", _dec(18, 2)), ("bonus", _dec(18, 2)), ("regular_hours", _dec(18, 2)),
        ("weekday_overtime", _dec(18, 2)), ("weekend_overtime", _dec(18, 2)),
        ("holiday_overtime", _dec(18, 2))),
    "std_times": _schema(
        ("item_id", L), ("model", S), ("process", S), ("hours_per_thousand", _dec(18, 6))),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of one landed table below a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the landed tables of one data folder.

    ``Tables(spark, path).work_reports`` returns the typed DataFrame; nothing is
    read until an action runs.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
