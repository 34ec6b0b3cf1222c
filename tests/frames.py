"""Small hand-built inputs with the edge cases the cleaning rules must handle.

All names, emails and phones here are made up for the tests.
"""

from __future__ import annotations

from valuetrail.sources.schemas import EXCHANGE_RATES, RAW_CUSTOMERS, RAW_ORDERS

NAN = float("nan")

# customer_id, full_name, email, phone, signup_date
CUSTOMERS = [
    (1, "Ada One", "old@example.com", "555-0100", "2023-01-15"),
    (1, "Ada One", None, "+1 (555) 010-0001", "2023-06-01"),
    (2, "Bo Two", "undated@example.com", "5550002", None),
    (2, "Bo Two", " Bo@Example.com ", "n/a", "2023-02-20"),
    (3, "Cy Three", "a@example.com", None, "2023-03-10"),
    (3, "Cy Three", "b@example.com", "0555", "2023-03-10"),
    (4, "Di Four", "  ", "  ", None),
    (5, "Ed Five", "not-an-email", "020 555 x12", "2023-12-31"),
]

# currency, rate_to_usd, date
RATES = [
    ("EUR", 1.1, "2023-05-01"),
    ("EUR", 1.2, "2023-05-01"),
    ("GBP", 1.25, "2023-05-01"),
    ("GBP", None, "2023-05-02"),
    ("USD", 2.0, "2023-05-01"),
    ("jpy", 0.01, "2023-05-01"),
    ("CAD", 0.5, "2023-05-01"),
]

# order_id, customer_id, order_date, total_amount, currency, status
ORDERS = [
    (1, 1, "2023-05-01", 200.0, "EUR", "DONE"),
    (2, 1, "2023-05-01", 100.0, " eur ", "DONE"),
    (3, 1, "2023-05-01", 10.005, "USD", "CANCELLED"),
    (4, 2, "2023-05-01", 100.0, None, "DONE"),
    (5, 2, "2023-05-01", 50.0, "", "DONE"),
    (6, 2, "2023-05-99", 100.0, "EUR", "DONE"),
    (7, 2, None, 40.0, "GBP", "DONE"),
    (8, 3, "2023-05-02", 80.0, "GBP", "DONE"),
    (9, 5, "2023-05-01", 1000.0, "JPY", "DONE"),
    (10, 5, "2023-05-01", 5.35, "CAD", "DONE"),
    (11, 5, "2023-05-01", 0.25, "CAD", "DONE"),
    (12, 1, "2023-05-01", 0.0, "USD", "DONE"),
    (13, 1, "2023-05-01", -5.0, "USD", "DONE"),
    (14, 1, "2023-05-01", None, "USD", "DONE"),
    (15, 99, "2023-05-01", 70.0, "USD", "DONE"),
    (16, None, "", 30.0, "USD", "DONE"),
    (None, 2, "2023-05-01", 5.0, "USD", "DONE"),
]

# Expected fact-table dollars per order id (dropped orders absent).
EXPECTED_USD = {
    1: 220.0, 2: 110.0, 3: 10.005, 4: 100.0, 5: 50.0, 6: 100.0, 7: 40.0, 8: None,
    9: 1000.0, 10: 2.67, 11: 0.12, 15: 70.0, 16: 30.0, None: 5.0,
}

# customer_id -> (full_name, email, phone, signup_date) of the dimension.
EXPECTED_DIM = {
    1: ("Ada One", "unknown@domain.com", "15550100001", "2023-06-01"),
    2: ("Bo Two", "Bo@Example.com", None, "2023-02-20"),
    3: ("Cy Three", "a@example.com", None, "2023-03-10"),
    4: ("Di Four", "unknown@domain.com", None, None),
    5: ("Ed Five", "not-an-email", "02055512", "2023-12-31"),
}

# Expected report, in order.
EXPECTED_REPORT = [
    (5, "Ed Five", 3, 1002.79, "2023-12"),
    (1, "Ada One", 3, 340.005, "2023-06"),
    (2, "Bo Two", 4, 295.0, "2023-02"),
    (3, "Cy Three", 1, 0.0, "2023-03"),
    (4, "Di Four", 0, 0.0, None),
]


def customers_df(spark, rows=CUSTOMERS):
    return spark.createDataFrame(rows, RAW_CUSTOMERS)


def orders_df(spark, rows=ORDERS):
    return spark.createDataFrame(rows, RAW_ORDERS)


def rates_df(spark, rows=RATES):
    return spark.createDataFrame(rows, EXCHANGE_RATES)
