"""Table names, the columns each input needs, and the output column order."""

from __future__ import annotations

CUSTOMERS = "customer_records"
ORDERS = "purchase_orders"
PAYMENTS = "order_payments"
LINES = "order_lines"
RAW_TABLES = (CUSTOMERS, ORDERS, PAYMENTS, LINES)

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PURCHASE_TS = "order_purchase_timestamp"

# Columns a refresh reads, per raw input: (column, required).
INPUT_COLUMNS: dict[str, tuple[tuple[str, bool], ...]] = {
    CUSTOMERS: (
        ("customer_id", True),
        ("customer_unique_id", True),
        ("customer_state", True),
    ),
    ORDERS: (
        ("order_id", True),
        ("customer_id", True),
        ("order_purchase_timestamp", True),
        ("order_status", False),
        ("order_approved_at", False),
        ("order_delivered_carrier_date", False),
        ("order_delivered_customer_date", False),
        ("order_estimated_delivery_date", False),
    ),
    PAYMENTS: (
        ("order_id", True),
        ("payment_value", True),
        ("payment_type", False),
    ),
    LINES: (
        ("order_id", True),
        ("price", False),
        ("freight_value", False),
    ),
}

# Full raw layouts as exported; the text columns stay text until the cleaning step.
RAW_SCHEMAS: dict[str, str] = {
    CUSTOMERS: (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string, ingest_seq bigint"
    ),
    ORDERS: (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string, ingested_at timestamp_ntz"
    ),
    LINES: (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date string, price string, freight_value string"
    ),
    PAYMENTS: (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value string, ingested_at timestamp_ntz"
    ),
}

AMOUNT_TYPE = "decimal(28,2)"
MONEY = "decimal(28,2)"
TOTAL_MONEY = "decimal(38,2)"

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_purchase_timestamp",
    "payment_value",
    "customer_unique_id",
    "customer_state",
    "total_price",
    "total_freight",
)

RFM_COLUMNS = (
    "customer_unique_id",
    "Recency",
    "Frequency",
    "Monetary",
    "R_Score",
    "F_Score",
    "M_Score",
    "RFM_Score",
    "Segment",
)

# Segment labels, in the priority order the rules are tried.
SEGMENTS = (
    "VIP High-Spender",
    "Frequent Bargain Buyer",
    "New Potential",
    "One-Time Big Purchase",
    "At Risk",
    "Opportunity Segment",
)
