"""Open ERP documents against the credit limits of their customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autoledger.operators.relational import latest_by, lookup_join

#: The currency of customers without a credit limit.
HOUSE_CURRENCY = "USD"
AS_OF = dt.date(2025, 12, 31)

CUSTOMER_CREDIT_EXPOSURE_SQL = f"""
WITH h AS (SELECT * FROM erp_doc_headers QUALIFY ROW_NUMBER() OVER (PARTITION BY mandt, vbeln ORDER BY extracted_at DESC) = 1),
l AS (SELECT * FROM erp_credit_limits QUALIFY ROW_NUMBER() OVER (PARTITION BY mandt, kunnr ORDER BY extracted_at DESC) = 1),
o AS (SELECT * FROM h WHERE erdat <= DATE '{AS_OF}' AND vdatu > DATE '{AS_OF}'),
k AS (SELECT mandt, kunnr FROM o UNION SELECT mandt, kunnr FROM l),
c AS (SELECT k.mandt, k.kunnr, l.klimk, COALESCE(l.waers, '{HOUSE_CURRENCY}') AS currency FROM k LEFT JOIN l ON l.mandt = k.mandt AND l.kunnr = k.kunnr),
d AS (SELECT c.*, o.vbeln, o.netwr,
             CASE WHEN o.waerk = c.currency THEN 1 ELSE (
               SELECT arg_max(r.ukurs, r.valid_from) FROM erp_exchange_rates r
               WHERE r.fcurr = o.waerk AND r.tcurr = c.currency AND r.valid_from <= o.erdat) END AS rate
      FROM c LEFT JOIN o ON o.mandt = c.mandt AND o.kunnr = c.kunnr)
SELECT mandt, kunnr, klimk AS credit_limit, currency, COUNT(vbeln) AS n_open, COALESCE(SUM(netwr * rate), 0) AS open_value,
       COUNT(vbeln) FILTER (WHERE rate IS NULL) AS n_unconverted, COALESCE(SUM(netwr * rate), 0) > klimk AS over_limit
FROM d GROUP BY mandt, kunnr, klimk, currency
"""


def rate_periods(rates: DataFrame) -> DataFrame:
    """Exchange rates with the first day on which the next one of the pair holds (null: none yet)."""
    pair = Window.partitionBy("fcurr", "tcurr").orderBy("valid_from")
    return rates.select("fcurr", "tcurr", "ukurs", "valid_from", F.lead("valid_from").over(pair).alias("valid_to"))


def converted(amounts: DataFrame, rates: DataFrame, source: str, target: str, day: str) -> DataFrame:
    """Add ``rate``: what one unit of ``source`` was worth in ``target`` on a day.

    That is the newest rate on or before the day; 1 for equal currencies, null where there is none.
    """
    found = rate_periods(rates)
    holds = (
        (F.col(source) == F.col("fcurr")) & (F.col(target) == F.col("tcurr"))
        & (F.col(day) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(day) < F.col("valid_to")))
    )
    rate = F.when(F.col(source) == F.col(target), F.lit(1.0)).otherwise(F.col("ukurs"))
    return lookup_join(amounts, found, holds, "left").withColumn("rate", rate).drop(*found.columns)


def customer_credit_exposure(headers: DataFrame, limits: DataFrame, rates: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Value of each customer's open documents in the currency of its limit, and whether it exceeds that.

    A document is open from its creation until the day before its delivery date. Documents and
    limits count in their latest version. Documents in a currency without a rate are only counted.
    """
    day = F.lit(as_of)
    columns = ["mandt", "vbeln", "kunnr", "erdat", "vdatu", "netwr", "waerk", "extracted_at"]
    opened = latest_by(headers.select(*columns), ["mandt", "vbeln"], "extracted_at").where((F.col("erdat") <= day) & (F.col("vdatu") > day))
    # Summed up per currency and day first, so that a customer with very many documents is no hot key of the joins.
    sums = opened.groupBy("mandt", "kunnr", "waerk", "erdat").agg(F.sum("netwr").alias("value"), F.count(F.lit(1)).alias("n"))
    newest = latest_by(limits, ["mandt", "kunnr"], "extracted_at").select("mandt", "kunnr", "klimk", "waers")
    customers = sums.join(newest, ["mandt", "kunnr"], "full_outer").withColumn("currency", F.coalesce("waers", F.lit(HOUSE_CURRENCY)))
    valued = converted(customers, rates, "waerk", "currency", "erdat")
    exposure = valued.groupBy("mandt", "kunnr").agg(
        F.first("klimk").alias("credit_limit"),
        F.first("currency").alias("currency"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_open"),
        F.coalesce(F.sum(F.col("value") * F.col("rate")), F.lit(0.0)).alias("open_value"),
        F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("n"))), F.lit(0)).alias("n_unconverted"),
    )
    return exposure.withColumn("over_limit", F.col("open_value") > F.col("credit_limit"))
