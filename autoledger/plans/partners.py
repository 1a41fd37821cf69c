"""What each vehicle brand receives about its own vehicles, without vehicle numbers and salespersons."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autoledger.functions.exprs import valid_sale
from autoledger.operators.relational import latest_by, lookup_join
from autoledger.plans.reports import dealer_pairs

SHARE_SCHEMA = "brand string, event string, event_id string, event_date date, country string, vehicle_token string, amount_usd double"

#: The shares with the vehicle number itself in place of its pseudonym, which depends on the key.
BRAND_PARTNER_SHARES_SQL = """
WITH s AS (SELECT *, upper(trim(oem_brand)) AS brand
           FROM (SELECT * FROM vehicle_sales QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1)
           WHERE dealer_id <> 99999 AND sale_price_usd > 0),
o AS (SELECT * FROM service_orders QUALIFY ROW_NUMBER() OVER (PARTITION BY service_order_id ORDER BY updated_at DESC) = 1),
f AS (SELECT vin, brand FROM s QUALIFY ROW_NUMBER() OVER (PARTITION BY vin ORDER BY sale_date, sale_id) = 1),
e AS (SELECT brand, 'sale' AS event, sale_id AS event_id, sale_date AS event_date, dealer_id, vin, sale_price_usd AS amount_usd FROM s
      UNION ALL SELECT brand, 'service', service_order_id, order_date, dealer_id, o.vin, total_usd FROM o JOIN f ON f.vin = o.vin WHERE status <> 'Cancelled')
SELECT brand, event, event_id, event_date, country, vin, amount_usd
FROM e LEFT JOIN (SELECT DISTINCT dealer_id, country FROM dealerships) d ON d.dealer_id = e.dealer_id
"""


def pseudonym(value: str | Column, key: bytes) -> Column:
    """Hex HMAC-SHA256 of a text under ``key``; null stays null.

    Without the key no one can try out values. It travels to the tasks inside the function: a
    literal in an expression would appear in query plans, and so in event logs.
    """
    @F.pandas_udf("string")
    def keyed_digest(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.new(key, v.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return keyed_digest(value)


def shared_events(sales: DataFrame, orders: DataFrame, dealers: DataFrame) -> DataFrame:
    """Valid sales and service orders with the brand that may see them, and the vehicle's number.

    A sale goes to the brand sold. An order goes to the brand of the vehicle's earliest valid sale,
    and to nobody if the network never sold it.
    """
    sales = latest_by(sales.select("sale_id", "recorded_at", "sale_date", "dealer_id", "vin", "oem_brand", "sale_price_usd"), "sale_id", "recorded_at")
    sold = sales.where(valid_sale()).select(
        F.upper(F.trim("oem_brand")).alias("brand"), F.lit("sale").alias("event"), F.col("sale_id").alias("event_id"),
        F.col("sale_date").alias("event_date"), "dealer_id", "vin", F.col("sale_price_usd").alias("amount_usd"))
    owner = sold.groupBy("vin").agg(F.min(F.struct("event_date", "event_id", "brand"))["brand"].alias("brand"))
    orders = latest_by(orders.select("service_order_id", "updated_at", "order_date", "dealer_id", "vin", "status", "total_usd"), "service_order_id", "updated_at")
    served = orders.where("status <> 'Cancelled'").join(owner, "vin").select(
        "brand", F.lit("service").alias("event"), F.col("service_order_id").alias("event_id"),
        F.col("order_date").alias("event_date"), "dealer_id", "vin", F.col("total_usd").alias("amount_usd"))
    return lookup_join(sold.unionByName(served), dealer_pairs(dealers, "country"), "dealer_id", "left")


def write_brand_shares(events: DataFrame, key: bytes, path: str) -> DataFrame:
    """Write one folder ``share=<brand>`` per brand under ``path``, a new folder, and return all rows.

    Vehicle numbers are replaced by pseudonyms before anything is shuffled or written. Under one
    key a vehicle has the same pseudonym in every run and for every brand.
    """
    shares = events.withColumn("vehicle_token", pseudonym(F.col("vin"), key)).select(
        "brand", "event", "event_id", "event_date", "country", "vehicle_token", "amount_usd", F.col("brand").alias("share"))
    # Large brands are split over several files, small ones get one.
    shares.hint("rebalance", "share").write.partitionBy("share").parquet(path)
    return events.sparkSession.read.schema(SHARE_SCHEMA).parquet(path).drop("share")
