"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**53: the hashed draws keep 53 bits so that the quotient is an exact double in [0, 1).
_DRAW_BITS = (1 << 53) - 1
_DRAW_SCALE = float(1 << 53)

# Sentinel dealer id of sales whose dealer does not exist.
UNKNOWN_DEALER = 99999


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero on the decimal value, as a double."""
    return F.round(col(c), scale).cast("double")


def pct(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """100 * numerator / denominator rounded half-up; NULL when the denominator is 0 or NULL."""
    ratio = F.try_divide(col(numerator).cast("double") * F.lit(100.0), col(denominator).cast("double"))
    return F.when(col(denominator) == 0, F.lit(None).cast("double")).otherwise(round_half_up(ratio, scale))


def margin_pct(price_sum: str | Column, cost_sum: str | Column, scale: int = 2) -> Column:
    """Gross margin 100 * (price - cost) / price from sums; NULL when the price sum is 0."""
    return pct(col(price_sum) - col(cost_sum), price_sum, scale)


def plain_number(c: str | Column) -> Column:
    """A double in plain decimal notation without needless zeros: 45000, 0.5, 12000000."""
    text = col(c).cast("string")  # such as 45000.0 or 1.2E7
    whole, digits = F.regexp_extract(text, r"^-?(\d+)", 1), F.regexp_replace(F.regexp_extract(text, r"^-?([\d.]+)", 1), r"\.", "")
    # How many digits stand before the decimal point.
    before = F.length(whole) + F.coalesce(F.nullif(F.regexp_extract(text, r"E(-?\d+)$", 1), F.lit("")).cast("int"), F.lit(0))
    shifted = F.when(before <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -before), digits)).otherwise(
        F.concat(F.rpad(digits, before, "0"), F.lit("."), F.substring(digits, before + 1, F.length(digits))))
    plain = F.concat(F.regexp_extract(text, "^-?", 0), F.regexp_replace(shifted, r"\.?0*$", ""))
    return F.when(text.rlike(r"\d"), F.when(col(c) == 0, F.lit("0")).otherwise(plain)).otherwise(text)


def month_start(c: str | Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(col(c), "month")


def week_start(c: str | Column) -> Column:
    """Monday of the ISO week of a date, as a date."""
    return F.date_trunc("week", col(c)).cast("date")


def day_start_utc(c: str | Column, plus_days: int = 0) -> Column:
    """Midnight UTC of a date plus ``plus_days``, whatever the time zone of the session."""
    return F.timestamp_seconds((F.unix_date(col(c)) + plus_days).cast("bigint") * 86400)


def quarter_number(c: str | Column) -> Column:
    """Calendar quarters since year 0, so that differences count quarters."""
    return F.year(col(c)) * 4 + F.quarter(col(c)) - 1


def uniform(seed: int | str, *cols: str | Column) -> Column:
    """A repeatable draw in [0, 1) from a seed and the given columns.

    The draw is a hash of the values, so it does not depend on partitioning, row order or
    the number of tasks, and rows alike in those columns draw alike.
    """
    h = F.xxhash64(F.lit(str(seed)), *[col(c) for c in cols])
    return h.bitwiseAND(F.lit(_DRAW_BITS)) / F.lit(_DRAW_SCALE)


def pick(values: Sequence[str], u: Column) -> Column:
    """Uniform choice from ``values`` by a draw ``u`` in [0, 1)."""
    idx = (F.floor(u * len(values)) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def int_between(u: Column, lo: int, hi: int) -> Column:
    """Integer lo..hi inclusive from a draw ``u`` in [0, 1)."""
    return (F.floor(u * (hi - lo + 1)) + lo).cast("int")


def hash_key(*cols: str | Column, sep: str = "|") -> Column:
    """Lower-case hex SHA-256 of the parts joined by ``sep``; NULL parts are skipped."""
    return F.sha2(F.concat_ws(sep, *[col(c).cast("string") for c in cols]), 256)


def valid_sale(dealer: str = "dealer_id", price: str = "sale_price_usd",
               unknown_dealer: int = UNKNOWN_DEALER) -> Column:
    """Predicate of a sale that counts in revenue: a known dealer and a positive price."""
    return (F.col(dealer) != F.lit(unknown_dealer)) & (F.col(price) > 0)


def known_dealer(dealer: str = "dealer_id", unknown_dealer: int = UNKNOWN_DEALER) -> Column:
    """Predicate of a sale whose dealer is not the unknown-dealer sentinel."""
    return F.col(dealer) != F.lit(unknown_dealer)


def clean_service(csi: str = "csi_score", total: str = "total_usd",
                  parts: str = "parts_cost_usd", labor: str = "labor_cost_usd") -> Column:
    """Service orders fit for modelling: score 1..5 and total = parts + labor at 2 places."""
    return F.col(csi).between(1, 5) & (
        F.round(F.col(total), 2) == F.round(F.col(parts) + F.col(labor), 2)
    )


def dealer_code(country_code: str | Column, dealer_id: str | Column, width: int = 5) -> Column:
    """Dealer code ``DLR-<country code>-<zero-padded id>``."""
    return F.concat(F.lit("DLR-"), col(country_code), F.lit("-"),
                    F.lpad(col(dealer_id).cast("string"), width, "0"))
