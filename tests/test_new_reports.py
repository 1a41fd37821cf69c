"""Reports and checks on small tables with results worked out by hand. All rows are made up."""

import datetime as dt

import pytest
from helpers import D, TS, dealer, frame, order, sale, stock
from pyspark.sql import functions as F

from autoledger.operators.merge import TableVersions
from autoledger.plans import credit, inventory, over_time, quality, quarantine, saved_reports
from autoledger.plans.saved_reports import SavedReport


def tuples(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_a_check_on_a_missing_column_leaves_the_others_their_verdicts(spark):
    orders = frame(spark, "service_orders", [order("A", 1, total=1.0), order("B", None), order("C", 9, csi=7)])
    tables = {
        "service_orders": orders.drop("csi_score"),
        "dealerships": frame(spark, "dealerships", [dealer(1), dealer(1), dealer(2, region=None)]),
        "vehicle_sales": lambda: spark.table("no_such_table"),
    }
    expected = {"total_mismatch": (1, 1), "csi_out_of_range": (0, None), "orphan_service_orders": (None, 1), "duplicate_dealer_ids": (None, None),
                "bad_price": (0, None), "no_such_check": (0, 9)}
    verdicts = quality.validation_verdicts(spark, tables, expected)
    found = {row.check_name: row for row in verdicts.collect()}
    assert {name: (row.observed, row.ok) for name, row in found.items()} == {
        "total_mismatch": (1, True), "csi_out_of_range": (None, False), "orphan_service_orders": (2, False),
        "duplicate_dealer_ids": (1, True), "bad_price": (None, False), "no_such_check": (None, False)}
    assert "csi_score" in found["csi_out_of_range"].error and "no_such_table" in found["bad_price"].error
    assert (found["total_mismatch"].lo, found["total_mismatch"].hi, found["total_mismatch"].error) == (1, 1, None)
    summary = quality.verdict_summary(verdicts).first()
    assert (summary.passed, summary.checks) == (2, 6)
    assert summary.failed == ["bad_price", "csi_out_of_range", "no_such_check", "orphan_service_orders"]
    assert quality.validation_verdicts(spark, tables, {}).count() == 0


def test_broken_reports_leave_the_others_and_their_last_table(spark):
    tables = {"vehicle_sales": frame(spark, "vehicle_sales", [sale("A", 1, 10.0), sale("B", 1, 30.0), sale("C", 2, 5.0)])}
    spark.range(3).createOrReplaceTempView("vehicle_sales")
    good = SavedReport("saved_good", """
        WITH totals AS (SELECT dealer_id, SUM(sale_price_usd) AS usd FROM vehicle_sales GROUP BY dealer_id)
        SELECT *, RANK() OVER (ORDER BY usd DESC) AS place FROM totals WHERE usd >= (SELECT MIN(usd) FROM totals) -- all;
        ORDER BY usd;""", "usd")
    found = saved_reports.run_saved_reports(spark, tables, [
        good,
        SavedReport("saved_broken", "SELEKT 1", "usd"),
        SavedReport("saved_command", "DROP VIEW vehicle_sales", "usd"),
        SavedReport("saved_no_measure", "SELECT 1 AS one", "usd"),
        SavedReport("saved_good", "SELECT no_such_column AS usd FROM vehicle_sales", "usd"),
        SavedReport("saved_nulls", "SELECT CAST(NULL AS INT) AS usd FROM vehicle_sales", "usd"),
    ]).collect()
    assert [(row.n_rows, row.control_total) for row in found] == [(2, 45.0), (None, None), (None, None), (None, None), (None, None), (3, None)]
    assert [row.error is None for row in found] == [True, False, False, False, False, True]
    assert tuples(spark.table("autoledger_gold.saved_good")) == [(1, 40.0, 1), (2, 5.0, 2)]
    assert spark.table("vehicle_sales").count() == 3  # the caller's own view is back
    spark.catalog.dropTempView("vehicle_sales")


def test_several_givers_serve_one_receiver_and_ties_go_by_id(spark):
    day, before = D(2026, 3, 2), D(2026, 3, 1)
    rows = [
        stock(day, 1, "P", 10),  # needs 40
        stock(day, 2, "P", 40), stock(day, 3, "P", 40),  # need 10 each
        stock(day, 4, "P", 65), stock(day, 5, "P", 75), stock(day, 6, "P", 65),  # spare 15, 25, 15
        stock(day, 7, "P", 900),  # another country
        stock(day, 8, "P", 900, obsolete=True), stock(day, 8, "P", 900),  # partly obsolete
        stock(before, 1, "P", 999), stock(day, 1, "P", 10), stock(day, 1, "P", 30),  # older, repeated and larger rows
        stock(day, 99, "P", 900), stock(day, 2, "p", 900),
    ]
    dealers = [dealer(n, country="A" if n < 7 or n == 8 else "B") for n in range(1, 9)] + [dealer(1, country="A")]
    found = inventory.stock_transfer_proposals(frame(spark, "parts_stock", rows), frame(spark, "dealerships", dealers))
    # Needs in order: 1 (40), 2 (10), 3 (10). Spares in order: 5 (25), 4 (15), 6 (15). Dealer 3 gets what is left.
    assert tuples(found) == [("A", "P", 4, 1, 15), ("A", "P", 5, 1, 25), ("A", "P", 6, 2, 10), ("A", "P", 6, 3, 5)]


def test_a_sale_that_moves_to_another_month_after_the_close(spark):
    january, february = D(2024, 1, 20), D(2024, 2, 3)
    rows = [
        sale("moved", 1, 100.0, day=january, recorded=TS(2024, 1, 20)), sale("moved", 1, 110.0, day=february, recorded=TS(2024, 2, 5)),
        sale("late", 1, 30.0, day=january, recorded=TS(2024, 2, 1)),  # recorded at the very close
        sale("in time", 1, 7.0, day=january, recorded=TS(2024, 1, 31, 23, 59, 59)),
        sale("repriced", 1, 5.0, day=january, recorded=TS(2024, 1, 21)), sale("repriced", 1, 4.0, day=january, recorded=TS(2024, 3, 1)),
        sale("voided", 2, 50.0, day=january, recorded=TS(2024, 1, 21)), sale("voided", 2, 0.0, day=january, recorded=TS(2024, 3, 1)),
        sale("orphan", 77, 50.0, day=january),
    ]
    dealers = frame(spark, "dealerships", [dealer(1, country="A"), dealer(1, country="A"), dealer(2, country="B")])
    found = over_time.monthly_revenue_restatement(frame(spark, "vehicle_sales", rows + rows[:3]), dealers)
    assert tuples(found) == [
        ("A", D(2024, 1, 1), 112.0, 41.0, 30.0, -71.0),
        ("A", D(2024, 2, 1), 110.0, 110.0, 0.0, 0.0),
        ("B", D(2024, 1, 1), 50.0, 0.0, 0.0, -50.0),
    ]


def test_exposure_takes_the_newest_rate_on_or_before_the_day(spark):
    at = TS(2025, 6, 1)

    def header(number, customer, value, currency, created=D(2025, 6, 10), due=D(2026, 2, 1), extracted=at):
        return ("100", number, created, "X", "OR", value, currency, "V1", customer, due, None, extracted)

    headers = frame(spark, "erp_doc_headers", [
        header("1", "A", 10.0, "EUR"), header("2", "A", 10.0, "EUR", created=D(2025, 6, 9)), header("3", "A", 10.0, "EUR", created=D(2025, 6, 1)),
        header("4", "A", 1.0, "USD"), header("5", "A", 900.0, "USD", due=D(2025, 12, 31)), header("6", "A", 900.0, "USD", created=D(2026, 1, 1)),
        header("7", "B", 5.0, "USD"), header("8", "C", 2.0, "EUR"),
        header("9", "A", 900.0, "USD"), header("9", "A", 3.0, "USD", extracted=TS(2025, 7, 1)),
    ])
    limits = frame(spark, "erp_credit_limits", [("100", "A", 26.0, "USD", at), ("100", "A", 99.0, "EUR", TS(2025, 1, 1)),
                                                ("100", "C", None, "EUR", at), ("100", "D", 0.0, "EUR", at)])
    rates = frame(spark, "erp_exchange_rates", [("EUR", "USD", D(2025, 6, 8), 1.1), ("EUR", "USD", D(2025, 6, 10), 1.2), ("USD", "EUR", D(2025, 1, 1), 0.5)])
    found = {row.kunnr: tuple(row)[2:] for row in credit.customer_credit_exposure(headers, limits, rates).collect()}
    # Two rates on nearby days, one document before any rate, equal currencies.
    assert found["A"] == (26.0, "USD", 5, pytest.approx(12.0 + 11.0 + 1.0 + 3.0), 1, True)
    assert found["B"] == (None, "USD", 1, 5.0, 0, None)
    assert found["C"] == (None, "EUR", 1, 2.0, 0, None)
    assert found["D"] == (0.0, "EUR", 0, 0.0, 0, False)


def test_quarters_without_visits_show_none(spark):
    sales = frame(spark, "vehicle_sales", [
        sale("1", 1, 9.0, day=D(2024, 2, 1), vin="V", brand=" korvana"), sale("2", 1, 9.0, day=D(2024, 5, 1), vin="V"),
        sale("3", 1, 9.0, day=D(2024, 3, 1), vin="W", brand="KORVANA "), sale("4", 1, 9.0, day=D(2025, 1, 1), vin="Z"),
    ])
    orders = frame(spark, "service_orders", [
        order("a", 1, day=D(2024, 1, 31), vin="V"),  # before the sale, in its quarter
        order("b", 1, day=D(2024, 8, 1), vin="V"), order("c", 1, day=D(2024, 9, 1), vin="V"),
        order("d", 1, day=D(2024, 4, 2), vin="W", updated=TS(2024, 4, 2)), order("d", 1, day=D(2024, 4, 2), vin="W", status="Cancelled", updated=TS(2024, 4, 3)),
        order("e", 1, day=D(2024, 12, 31), vin="other"),
    ])
    found = over_time.service_retention_cohorts(sales, orders)
    cohort = D(2024, 1, 1)
    assert tuples(found) == [("KORVANA", cohort, n, 2, back, share) for n, back, share in [(0, 0, 0.0), (1, 0, 0.0), (2, 1, 50.0), (3, 0, 0.0)]]


def test_a_fall_without_a_movement_was_not_used(spark):
    days = [D(2026, 1, 1), D(2026, 1, 11), D(2026, 1, 21)]
    rows = [
        stock(days[0], 1, "P", 100, moved=None), stock(days[1], 1, "P", 60, moved=days[0]),  # no movement since the first day
        stock(days[2], 1, "P", 50, moved=dt.date(2026, 1, 12)), stock(days[2], 1, "P", -5, moved=None),
        stock(days[0], 1, "Q", 7), stock(days[0], 2, "P", 7),
    ]
    found = inventory.parts_stock_turnover(frame(spark, "parts_stock", rows + rows[:2]))
    assert tuples(found) == [(1, "Motor", 1600, 10, 160.0), (2, "Motor", 0, 0, None)]


def test_funnel_keeps_sales_without_a_salesperson(spark):
    rows = [sale("1", 1, 10.0, salesperson=None, finance=None, days=None), sale("2", 1, 10.0, units=3), sale("2", 1, 20.0, finance=False, days=8, recorded=TS(2025, 1, 1)),
            sale("3", 1, 1.0, days=None), sale("4", 99999, 9.0), sale("5", 1, 0.0)]
    found = over_time.salesperson_funnel(frame(spark, "vehicle_sales", rows))
    month = D(2024, 1, 1)
    assert tuples(found) == [("SP-0001", month, 2, 2, 21.0, 50.0, 8.0), (None, month, 1, 1, 10.0, None, None)]


def test_corrections_move_a_sale_out_of_quarantine_and_back(spark, scratch):
    tables = TableVersions(spark, f"{scratch}/sales")

    def run(dealers, *rows):
        listing = quarantine.publish_with_quarantine(tables, frame(spark, "vehicle_sales", rows), frame(spark, "dealerships", [dealer(n) for n in dealers]))
        found = {row.sale_id: row.reasons for row in listing.collect()}
        published, held = (tables.read(name) for name in ("published", "quarantined"))
        assert {row.sale_id for row in published.collect()} == {name for name, reasons in found.items() if not reasons}
        assert {row.sale_id: row.reasons for row in held.collect()} == {name: reasons for name, reasons in found.items() if reasons}
        assert published.count() + held.count() == len(found)
        return found

    good, bad = sale("A", 1, 10.0, recorded=TS(2024, 1, 1)), sale("B", 2, 0.0, cost=5.0, recorded=TS(2024, 1, 1))
    assert run([1], good, bad, bad) == {"A": None, "B": "orphan_dealer,bad_price,negative_margin"}
    corrected = sale("B", 1, 9.0, recorded=TS(2024, 1, 2))
    assert run([1], corrected) == {"A": None, "B": None}
    assert run([1], bad) == {"A": None, "B": None}  # an older version changes nothing
    assert run([1], sale("B", 1, 9.0, cost=9.5, recorded=TS(2024, 1, 3)), sale("C", 3, 1.0)) == {"A": None, "B": "negative_margin", "C": "orphan_dealer"}
    assert run([1, 3]) == {"A": None, "B": "negative_margin", "C": None}  # the dealer has become known


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Lima"])
def test_months_close_in_utc(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    closes = F.unix_micros(over_time.day_start_utc(F.last_day(F.lit("2024-01-05").cast("date")), 1))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert spark.range(1).select(closes).first()[0] == 1706745600 * 10**6
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
