"""Table names, schemas and readers for the dealer-network tables.

Each table is one Parquet dataset named after the table inside a base folder. A known table
that lacks one of its columns fails when it is read, not deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEALERSHIPS = "dealerships"
VEHICLE_SALES = "vehicle_sales"
SERVICE_ORDERS = "service_orders"
PARTS_STOCK = "parts_stock"
ERP_CUSTOMERS = "erp_customers"
ERP_MATERIALS = "erp_materials"
ERP_DOC_HEADERS = "erp_doc_headers"
ERP_DOC_ITEMS = "erp_doc_items"
ERP_CREDIT_LIMITS = "erp_credit_limits"
ERP_EXCHANGE_RATES = "erp_exchange_rates"

S, D, L, I, F, B, TS = (
    T.StringType(),
    T.DateType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    DEALERSHIPS: _schema(
        ("dealer_id", L), ("dealer_code", S), ("dealer_name", S), ("country", S), ("city", S),
        ("region", S), ("dealer_type", S), ("oem_brand", S), ("opened_date", D),
        ("latitude", F), ("longitude", F),
    ),
    VEHICLE_SALES: _schema(
        ("sale_id", S), ("sale_date", D), ("dealer_id", L), ("vin", S), ("oem_brand", S),
        ("segment", S), ("model", S), ("units", I), ("sale_price_usd", F),
        ("vehicle_cost_usd", F), ("finance_attached", B), ("salesperson_id", S),
        ("days_to_deliver", I), ("recorded_at", TS),
    ),
    SERVICE_ORDERS: _schema(
        ("service_order_id", S), ("order_date", D), ("dealer_id", L), ("vin", S),
        ("service_type", S), ("labor_hours", F), ("parts_cost_usd", F), ("labor_cost_usd", F),
        ("total_usd", F), ("csi_score", I), ("status", S), ("updated_at", TS),
    ),
    PARTS_STOCK: _schema(
        ("snapshot_date", D), ("dealer_id", L), ("part_number", S), ("part_category", S),
        ("on_hand_qty", I), ("reorder_point", I), ("unit_cost_usd", F),
        ("last_movement_date", D), ("obsolete_flag", B),
    ),
    ERP_CUSTOMERS: _schema(
        ("mandt", S), ("kunnr", S), ("name1", S), ("land1", S), ("ort01", S), ("regio", S),
        ("pstlz", S), ("extracted_at", TS),
    ),
    ERP_MATERIALS: _schema(
        ("mandt", S), ("matnr", S), ("mtart", S), ("matkl", S), ("meins", S), ("brgew", F),
        ("ntgew", F), ("maktx", S),
    ),
    ERP_DOC_HEADERS: _schema(
        ("mandt", S), ("vbeln", S), ("erdat", D), ("ernam", S), ("auart", S), ("netwr", F),
        ("waerk", S), ("vkorg", S), ("kunnr", S), ("vdatu", D), ("aedat", D),
        ("extracted_at", TS),
    ),
    ERP_DOC_ITEMS: _schema(
        ("mandt", S), ("vbeln", S), ("posnr", S), ("matnr", S), ("arktx", S), ("kwmeng", I),
        ("netwr", F), ("werks", S), ("meins", S), ("extracted_at", TS),
    ),
    ERP_CREDIT_LIMITS: _schema(("mandt", S), ("kunnr", S), ("klimk", F), ("waers", S), ("extracted_at", TS)),
    ERP_EXCHANGE_RATES: _schema(("fcurr", S), ("tcurr", S), ("valid_from", D), ("ukurs", F)),
}

BUSINESS_TABLES = (DEALERSHIPS, VEHICLE_SALES, SERVICE_ORDERS, PARTS_STOCK)
ERP_TABLES = (ERP_CUSTOMERS, ERP_MATERIALS, ERP_DOC_HEADERS, ERP_DOC_ITEMS)
ALL_TABLES = BUSINESS_TABLES + ERP_TABLES


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table from ``base``: a known table's declared columns, or all of another's."""
    df = spark.read.parquet(table_path(base, name))
    if name not in SCHEMAS:
        return df
    missing = [c for c in SCHEMAS[name].names if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} has no column {', '.join(missing)}")
    return df.select(*SCHEMAS[name].names)


class Tables:
    """Lazy accessors for the tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)
