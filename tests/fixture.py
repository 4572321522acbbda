"""A small hand-worked set of raw tables with the defects the cleaning step must handle.

All rows are made up for the tests: a padded person id, a conflicting later customer record,
one person in two states, a null state, an unpaid latest order, a null status, an unknown
account, an unparseable timestamp, a repeated payment row and a null amount.
"""

import datetime as dt

from rfmlens.sources.tables import RawTables

T0 = dt.datetime(2018, 6, 1)

CUSTOMERS = [
    ("c1", "  u1 ", "01000", "Alpha", "SP", 1),
    ("c1", "u9", "01000", "Beta", "RJ", 2),
    ("c2", "u1", "02000", "Gamma", "RJ", 3),
    ("c3", "u2", "03000", "Delta", "MG", 4),
    ("c4", "u3", "04000", "Eps", "SP", 5),
    ("c5", "u4", "05000", "Zeta", None, 6),
    ("c6", "u5", "06000", "Eta", "SP", 7),
]
ORDERS = [
    ("o1", "c1", "delivered", "2018-01-01 10:00:00"),
    ("o2", "c2", "delivered", "2018-03-01 12:00:00"),
    ("o3", "c3", "delivered", "2018-02-27 13:00:00"),
    ("o4", "c4", "delivered", "2018-01-15 08:00:00"),
    ("o5", "c5", "delivered", "2017-12-01 12:00:00"),
    ("o6", "c6", "delivered", "2018-04-01 00:00:00"),
    ("o7", "c3", "canceled", "2018-02-01 09:00:00"),
    ("o8", "c3", "unavailable", "2018-02-02 09:00:00"),
    ("o9", "c4", "shipped", "2018-02-03 09:00:00"),
    ("o10", "c4", None, "2018-02-04 09:00:00"),
    ("o11", "cX", "delivered", "2018-03-02 12:00:00"),
    ("o12", "c4", "delivered", "not-a-date"),
]
PAYMENTS = [
    ("o1", 1, "credit_card", 1, "60.00"),
    ("o1", 2, "voucher", 1, "20.00"),
    ("o1", 2, "voucher", 1, "20.00"),
    ("o2", 1, "boleto", 1, "50.50"),
    ("o3", 1, "credit_card", 1, "30.00"),
    ("o4", 1, "credit_card", 1, "200.00"),
    ("o5", 1, "voucher", 1, None),
    ("o7", 1, "credit_card", 1, "99.00"),
    ("o11", 1, "boleto", 1, "10.00"),
    ("o12", 1, "credit_card", 1, "5.25"),
]
LINES = [
    ("o1", 1, "40.00", "5.00"),
    ("o1", 2, "50.00", "5.00"),
    ("o2", 1, "45.00", "5.50"),
    ("o4", 1, "190.00", "10.00"),
    ("o7", 1, "90.00", "9.00"),
]


def raw_tables(spark) -> RawTables:
    customers = spark.createDataFrame(
        CUSTOMERS,
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string, ingest_seq bigint",
    )
    orders = spark.createDataFrame(
        [(*o, None, None, None, "2018-05-01 00:00:00", T0) for o in ORDERS],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string, ingested_at timestamp_ntz",
    )
    payments = spark.createDataFrame(
        [(*p, T0) for p in PAYMENTS],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, "
        "payment_value string, ingested_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(o, i, "p1", "s1", "2018-01-01 00:00:00", price, freight) for o, i, price, freight in LINES],
        "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date string, "
        "price string, freight_value string",
    )
    return RawTables(customers, orders, payments, lines)
