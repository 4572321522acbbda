"""Independent SQL statements (DuckDB dialect) stating what each query returns.

They run over views named ``customer_records``, ``purchase_orders``, ``order_payments`` and
``order_lines`` and serve as executable specifications in the test-suite: every Spark query
is compared with its statement here, row for row. They use the default dashboard filter.
"""

from __future__ import annotations

# The Unicode White_Space code points, as DuckDB characters.
_WS = "||".join(
    f"chr({c})"
    for c in (9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198,
              8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288)
)


def _amount(col: str) -> str:
    t = f"trim({col}, {_WS})"
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({t} AS DECIMAL(18,2)) END"


def _ts(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN TRY_CAST({col} AS TIMESTAMP) END"
    )


_TS_COLS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

CUSTOMERS_CLEAN_CTE = f"""
customers_clean AS (
    SELECT customer_id,
           NULLIF(trim(customer_unique_id, {_WS}), '') AS customer_unique_id,
           customer_state
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingest_seq) AS rn
          FROM customer_records)
    WHERE rn = 1
)"""

PARSED_ORDERS_CTE = f"""
parsed_orders AS (
    SELECT order_id, customer_id, order_status,
           {", ".join(f"{_ts(c)} AS {c}" for c in _TS_COLS)}
    FROM purchase_orders
)"""

PAYMENTS_AGG_CTE = f"""
payments_agg AS (
    SELECT order_id, CAST(SUM(COALESCE({_amount("payment_value")}, 0)) AS DECIMAL(28,2)) AS payment_value
    FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id
)"""

ITEMS_AGG_CTE = f"""
items_agg AS (
    SELECT order_id,
           CAST(SUM(COALESCE({_amount("price")}, 0)) AS DECIMAL(28,2)) AS total_price,
           CAST(SUM(COALESCE({_amount("freight_value")}, 0)) AS DECIMAL(28,2)) AS total_freight
    FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
)"""

FACTS_CTES = f"""{CUSTOMERS_CLEAN_CTE},{PAYMENTS_AGG_CTE},{ITEMS_AGG_CTE},
delivered AS (
    SELECT order_id, customer_id, {_ts("order_purchase_timestamp")} AS order_purchase_timestamp
    FROM purchase_orders WHERE order_status = 'delivered'
),
order_facts AS (
    SELECT d.order_id, d.customer_id, d.order_purchase_timestamp, p.payment_value,
           c.customer_unique_id, c.customer_state,
           CAST(COALESCE(i.total_price, 0) AS DECIMAL(28,2)) AS total_price,
           CAST(COALESCE(i.total_freight, 0) AS DECIMAL(28,2)) AS total_freight
    FROM delivered d
    JOIN payments_agg p ON p.order_id = d.order_id
    LEFT JOIN items_agg i ON i.order_id = d.order_id
    LEFT JOIN customers_clean c ON c.customer_id = d.customer_id
)"""


def _rfm_ctes(facts: str = "order_facts", suffix: str = "") -> str:
    s = suffix
    return f"""
snap{s} AS (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS snapshot FROM {facts}),
rfm_metrics{s} AS (
    SELECT customer_unique_id,
           CAST(date_sub('day', max(order_purchase_timestamp), (SELECT snapshot FROM snap{s})) AS INTEGER) AS Recency,
           CAST(count(order_id) AS BIGINT) AS Frequency,
           CAST(sum(payment_value) AS DECIMAL(28,2)) AS Monetary
    FROM {facts} WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
),
quart{s} AS (
    SELECT quantile_cont(Recency, [0.25, 0.5, 0.75]) AS rq,
           quantile_cont(Frequency, [0.25, 0.5, 0.75]) AS fq,
           quantile_cont(CAST(Monetary * 100 AS BIGINT), [0.25, 0.5, 0.75]) AS mq
    FROM rfm_metrics{s}
),
scored{s} AS (
    SELECT m.*,
           CASE WHEN Recency <= rq[1] THEN 4 WHEN Recency <= rq[2] THEN 3 WHEN Recency <= rq[3] THEN 2 ELSE 1 END AS R_Score,
           CASE WHEN Frequency <= fq[1] THEN 1 WHEN Frequency <= fq[2] THEN 2 WHEN Frequency <= fq[3] THEN 3 ELSE 4 END AS F_Score,
           CASE WHEN CAST(Monetary * 100 AS BIGINT) <= mq[1] THEN 1 WHEN CAST(Monetary * 100 AS BIGINT) <= mq[2] THEN 2
                WHEN CAST(Monetary * 100 AS BIGINT) <= mq[3] THEN 3 ELSE 4 END AS M_Score
    FROM rfm_metrics{s} m CROSS JOIN quart{s}
),
rfm{s} AS (
    SELECT customer_unique_id, Recency, Frequency, Monetary,
           CAST(R_Score AS INTEGER) AS R_Score, CAST(F_Score AS INTEGER) AS F_Score, CAST(M_Score AS INTEGER) AS M_Score,
           CAST(R_Score AS VARCHAR) || CAST(F_Score AS VARCHAR) || CAST(M_Score AS VARCHAR) AS RFM_Score,
           CASE WHEN R_Score >= 3 AND F_Score >= 3 AND M_Score >= 3 THEN 'VIP High-Spender'
                WHEN F_Score >= 3 AND M_Score <= 2 THEN 'Frequent Bargain Buyer'
                WHEN R_Score = 4 AND F_Score <= 2 THEN 'New Potential'
                WHEN F_Score = 1 AND M_Score >= 3 THEN 'One-Time Big Purchase'
                WHEN R_Score <= 2 AND F_Score <= 2 THEN 'At Risk'
                ELSE 'Opportunity Segment' END AS Segment
    FROM scored{s}
)"""


RFM_CTES = FACTS_CTES + "," + _rfm_ctes()

COHORT_CTES = RFM_CTES + """,
filtered_orders AS (
    SELECT *, CAST(order_purchase_timestamp AS DATE) AS order_date
    FROM order_facts WHERE order_purchase_timestamp IS NOT NULL
),
cohort AS (
    SELECT * FROM rfm
    WHERE customer_unique_id IN (SELECT customer_unique_id FROM filtered_orders WHERE customer_unique_id IS NOT NULL)
)"""

_RFM_COLS = "customer_unique_id, Recency, Frequency, Monetary, R_Score, F_Score, M_Score, RFM_Score, Segment"
_FACT_COLS = (
    "order_id, customer_id, order_purchase_timestamp, payment_value, customer_unique_id, customer_state, "
    "total_price, total_freight"
)

CLEAN_CUSTOMERS = f"WITH {CUSTOMERS_CLEAN_CTE} SELECT * FROM customers_clean"
PARSE_ORDER_TIMESTAMPS = f"WITH {PARSED_ORDERS_CTE} SELECT * FROM parsed_orders"
CLEAN_ORDERS = (
    f"WITH {PARSED_ORDERS_CTE} SELECT * FROM parsed_orders "
    "WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable')"
)
DELIVERED_ORDERS = f"""
SELECT order_id, customer_id, {_ts("order_purchase_timestamp")} AS order_purchase_timestamp
FROM purchase_orders WHERE order_status = 'delivered'"""
FULFILMENT_ORDERS = (
    f"WITH {PARSED_ORDERS_CTE} SELECT * FROM parsed_orders WHERE order_status IN ('delivered', 'shipped', 'invoiced')"
)
PAYMENT_TOTALS = f"WITH {PAYMENTS_AGG_CTE} SELECT * FROM payments_agg"
ITEM_TOTALS = f"WITH {ITEMS_AGG_CTE} SELECT * FROM items_agg"
ITEM_TOTALS_NO_FREIGHT = f"""
SELECT order_id, CAST(SUM(COALESCE({_amount("price")}, 0)) AS DECIMAL(28,2)) AS total_price,
       CAST(0 AS DECIMAL(28,2)) AS total_freight
FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id"""
ORDER_STATUS_UPSERT = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM purchase_orders)
WHERE rn = 1"""
QUARANTINE_BAD_ROWS = f"""
SELECT 'purchase_orders' AS source_table, order_id AS record_key, 'bad_purchase_timestamp' AS reason
FROM purchase_orders WHERE ({_ts("order_purchase_timestamp")}) IS NULL
UNION ALL SELECT 'purchase_orders', order_id, 'missing_status' FROM purchase_orders WHERE order_status IS NULL
UNION ALL SELECT 'purchase_orders', order_id, 'missing_customer_id' FROM purchase_orders WHERE customer_id IS NULL
UNION ALL SELECT 'customer_records', customer_id, 'missing_person' FROM customer_records
    WHERE NULLIF(trim(customer_unique_id, {_WS}), '') IS NULL
UNION ALL SELECT 'order_payments', order_id, 'bad_payment_value' FROM order_payments WHERE ({_amount("payment_value")}) IS NULL
UNION ALL SELECT 'order_lines', order_id, 'bad_price' FROM order_lines WHERE ({_amount("price")}) IS NULL
UNION ALL SELECT 'order_lines', order_id, 'bad_freight' FROM order_lines WHERE ({_amount("freight_value")}) IS NULL"""

ORDER_FACTS = f"WITH {FACTS_CTES} SELECT * FROM order_facts"
SNAPSHOT = f"WITH {FACTS_CTES} SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS snapshot FROM order_facts"
RFM_METRICS = f"WITH {RFM_CTES} SELECT * FROM rfm_metrics"
RFM_QUARTILES = f"""
WITH {RFM_CTES}
SELECT 'Recency' AS metric, rq[1] AS q25, rq[2] AS q50, rq[3] AS q75 FROM quart
UNION ALL SELECT 'Frequency', fq[1], fq[2], fq[3] FROM quart
UNION ALL SELECT 'Monetary', mq[1] / 100.0, mq[2] / 100.0, mq[3] / 100.0 FROM quart"""
RFM_SEGMENTS = f"WITH {RFM_CTES} SELECT {_RFM_COLS} FROM rfm"
FULL_REFRESH = RFM_SEGMENTS
STAGE_ROW_COUNTS = f"""
WITH {RFM_CTES}
SELECT 'customers_clean' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM customers_clean
UNION ALL SELECT 'payments_agg', count(*) FROM payments_agg
UNION ALL SELECT 'items_agg', count(*) FROM items_agg
UNION ALL SELECT 'order_facts', count(*) FROM order_facts
UNION ALL SELECT 'rfm', count(*) FROM rfm"""


def _as_of_ctes(cutoff: str, suffix: str) -> str:
    return (
        f"facts{suffix} AS (SELECT * FROM order_facts WHERE order_purchase_timestamp < TIMESTAMP '{cutoff}'),"
        + _rfm_ctes(f"facts{suffix}", suffix)
    )


RFM_AS_OF = f"WITH {FACTS_CTES}, {_as_of_ctes('2018-01-01 00:00:00', '_a')} SELECT {_RFM_COLS} FROM rfm_a"
_MIGRATION_CTES = f"""{FACTS_CTES}, {_as_of_ctes('2018-01-01 00:00:00', '_b')}, {_as_of_ctes('2018-07-01 00:00:00', '_c')},
migration AS (
    SELECT c.customer_unique_id, b.Segment AS segment_before, c.Segment AS segment_after, c.Monetary
    FROM rfm_c c LEFT JOIN rfm_b b ON b.customer_unique_id = c.customer_unique_id
)"""
SEGMENT_MIGRATION = f"WITH {_MIGRATION_CTES} SELECT customer_unique_id, segment_before, segment_after FROM migration"
SEGMENT_TRANSITION_MATRIX = f"""
WITH {_MIGRATION_CTES}
SELECT segment_before, segment_after, CAST(count(*) AS BIGINT) AS persons,
       CAST(sum(Monetary) AS DECIMAL(38,2)) AS monetary_after
FROM migration GROUP BY segment_before, segment_after"""

FILTER_SEGMENTS = RFM_SEGMENTS
FILTER_STATES = ORDER_FACTS
FILTER_DATES = f"WITH {FACTS_CTES} SELECT * FROM order_facts WHERE order_purchase_timestamp IS NOT NULL"
FILTER_ORDERS = f"WITH {COHORT_CTES} SELECT * FROM filtered_orders"
COHORT = f"WITH {COHORT_CTES} SELECT {_RFM_COLS} FROM cohort"
FILTER_OPTIONS = f"""
WITH {RFM_CTES},
opts AS (
    SELECT DISTINCT 'segment' AS kind, Segment AS value FROM rfm
    UNION ALL SELECT DISTINCT 'state', customer_state FROM order_facts
)
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY value ASC NULLS FIRST) AS INTEGER) AS position, value
FROM opts"""
PURCHASE_DATE_BOUNDS = f"""
WITH {FACTS_CTES}
SELECT CAST(min(order_purchase_timestamp) AS DATE) AS first_date, CAST(max(order_purchase_timestamp) AS DATE) AS last_date
FROM order_facts"""

KPIS = f"""
WITH {COHORT_CTES}
SELECT CAST(count(*) AS BIGINT) AS customers,
       CAST(COALESCE(sum(Monetary), 0) AS DECIMAL(38,2)) AS total_monetary,
       COALESCE(CAST(sum(Frequency) AS DOUBLE) / NULLIF(count(Frequency), 0), 0.0) AS mean_frequency,
       COALESCE(CAST(sum(Recency) AS DOUBLE) / NULLIF(count(Recency), 0), 0.0) AS mean_recency
FROM cohort"""
KPIS_BY_STATE = f"""
WITH {RFM_CTES},
pairs AS (
    SELECT DISTINCT customer_state, customer_unique_id FROM order_facts
    WHERE order_purchase_timestamp IS NOT NULL AND customer_state IS NOT NULL AND customer_unique_id IS NOT NULL
),
per_state AS (
    SELECT p.customer_state, count(*) AS customers, sum(r.Monetary) AS total_monetary,
           CAST(sum(r.Frequency) AS DOUBLE) / NULLIF(count(r.Frequency), 0) AS mean_frequency,
           CAST(sum(r.Recency) AS DOUBLE) / NULLIF(count(r.Recency), 0) AS mean_recency
    FROM pairs p JOIN rfm r ON r.customer_unique_id = p.customer_unique_id
    GROUP BY p.customer_state
),
states AS (SELECT DISTINCT customer_state FROM order_facts WHERE customer_state IS NOT NULL)
SELECT s.customer_state, CAST(COALESCE(customers, 0) AS BIGINT) AS customers,
       CAST(COALESCE(total_monetary, 0) AS DECIMAL(38,2)) AS total_monetary,
       COALESCE(mean_frequency, 0.0) AS mean_frequency, COALESCE(mean_recency, 0.0) AS mean_recency
FROM states s LEFT JOIN per_state USING (customer_state)"""
SEGMENT_SUMMARY = f"""
WITH {COHORT_CTES},
seg AS (SELECT Segment, CAST(count(*) AS BIGINT) AS CustomerCount, CAST(sum(Monetary) AS DECIMAL(38,2)) AS Revenue
        FROM cohort GROUP BY Segment)
SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, Segment ASC) AS INTEGER) AS position, Segment, CustomerCount, Revenue
FROM seg"""
SEGMENT_REVENUE_SHARE = f"""
WITH {COHORT_CTES},
seg AS (SELECT Segment, CAST(sum(Monetary) AS DECIMAL(38,2)) AS Revenue FROM cohort GROUP BY Segment),
tot AS (SELECT sum(Monetary) AS total FROM cohort)
SELECT Segment, Revenue, CASE WHEN total <> 0 THEN CAST(Revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM seg CROSS JOIN tot"""
RFM_SCATTER = f"WITH {COHORT_CTES} SELECT customer_unique_id, Recency, Frequency, Monetary, Segment FROM cohort"


def _histogram(value: str, scale: str) -> str:
    return f"""
WITH {COHORT_CTES},
x AS (SELECT CAST({value} AS BIGINT) AS x FROM cohort WHERE {value} IS NOT NULL),
rng AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
b AS (
    SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least((x - lo) * 30 // (hi - lo), 29) END AS INTEGER) AS bin, lo, hi
    FROM x CROSS JOIN rng
)
SELECT bin,
       (CAST(lo AS DOUBLE) + bin * CAST(hi - lo AS DOUBLE) / 30) / {scale} AS lower,
       (CAST(lo AS DOUBLE) + (bin + 1) * CAST(hi - lo AS DOUBLE) / 30) / {scale} AS upper,
       CAST(count(*) AS BIGINT) AS count
FROM b GROUP BY bin, lo, hi"""


HISTOGRAM_RECENCY = _histogram("Recency", "1.0")
HISTOGRAM_FREQUENCY = _histogram("Frequency", "1.0")
HISTOGRAM_MONETARY = _histogram("Monetary * 100", "100.0")
TOP_CUSTOMERS = f"""
WITH {COHORT_CTES}
SELECT CAST(row_number() OVER (ORDER BY Monetary DESC, customer_unique_id ASC) AS INTEGER) AS rank,
       customer_unique_id, Segment, Recency, Frequency, Monetary
FROM cohort ORDER BY Monetary DESC, customer_unique_id ASC LIMIT 25"""
TOP_CUSTOMERS_PER_SEGMENT = f"""
WITH {COHORT_CTES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Segment ORDER BY Monetary DESC, customer_unique_id ASC) AS rk FROM cohort
)
SELECT Segment, CAST(rk AS INTEGER) AS rank, customer_unique_id, Recency, Frequency, Monetary FROM ranked WHERE rk <= 25"""
DAILY_TREND = f"""
WITH {COHORT_CTES}
SELECT order_date, CAST(sum(payment_value) AS DECIMAL(38,2)) AS Revenue, CAST(count(*) AS BIGINT) AS Orders
FROM filtered_orders GROUP BY order_date"""
DAILY_TREND_BY_STATE = f"""
WITH {COHORT_CTES}
SELECT order_date, customer_state, CAST(sum(payment_value) AS DECIMAL(38,2)) AS Revenue, CAST(count(*) AS BIGINT) AS Orders
FROM filtered_orders GROUP BY order_date, customer_state"""
MONTHLY_TREND = f"""
WITH {COHORT_CTES}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(payment_value) AS DECIMAL(38,2)) AS Revenue,
       CAST(count(*) AS BIGINT) AS Orders, CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS persons
FROM filtered_orders GROUP BY 1"""
PAYMENT_MIX = """
WITH c AS (SELECT payment_type, count(*) AS n FROM order_payments WHERE payment_type IS NOT NULL GROUP BY payment_type),
s AS (SELECT payment_type, n * 100 / (SELECT sum(n) FROM c) AS percent FROM c)
SELECT CAST(row_number() OVER (ORDER BY percent DESC, payment_type ASC) AS INTEGER) AS position, payment_type,
       CAST(percent AS DOUBLE) AS percent
FROM s"""
PAYMENT_MIX_BY_SEGMENT = f"""
WITH {RFM_CTES},
rows_ AS (
    SELECT r.Segment, p.payment_type
    FROM order_payments p
    JOIN order_facts f ON f.order_id = p.order_id
    JOIN rfm r ON r.customer_unique_id = f.customer_unique_id
    WHERE p.payment_type IS NOT NULL
),
c AS (SELECT Segment, payment_type, count(*) AS n FROM rows_ GROUP BY Segment, payment_type)
SELECT Segment, payment_type, CAST(n * 100 / sum(n) OVER (PARTITION BY Segment) AS DOUBLE) AS percent FROM c"""
STATE_SEGMENT_MATRIX = f"""
WITH {RFM_CTES},
pairs AS (
    SELECT DISTINCT customer_state, customer_unique_id FROM order_facts
    WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
)
SELECT p.customer_state, r.Segment, CAST(count(*) AS BIGINT) AS persons, CAST(sum(r.Monetary) AS DECIMAL(38,2)) AS monetary
FROM pairs p JOIN rfm r ON r.customer_unique_id = p.customer_unique_id
GROUP BY p.customer_state, r.Segment"""
COHORT_CSV_EXPORT = COHORT
ORDERS_CSV_EXPORT = FILTER_ORDERS

ORDER_STATUS_VALUES = (
    "SELECT order_status, CAST(count(*) AS BIGINT) AS row_count FROM purchase_orders GROUP BY order_status"
)
DUPLICATE_COUNT = """
SELECT 'customer_records' AS table_name, CAST((SELECT count(*) FROM customer_records)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_records)) AS BIGINT) AS duplicates
UNION ALL SELECT 'purchase_orders', (SELECT count(*) FROM purchase_orders)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_orders))
UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments))
UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines))"""
PREVIEW = """
SELECT * FROM purchase_orders
ORDER BY order_id NULLS FIRST, customer_id NULLS FIRST, order_status NULLS FIRST, order_purchase_timestamp NULLS FIRST,
         order_approved_at NULLS FIRST, order_delivered_carrier_date NULLS FIRST,
         order_delivered_customer_date NULLS FIRST, order_estimated_delivery_date NULLS FIRST, ingested_at NULLS FIRST
LIMIT 5"""
ORPHAN_ORDERS = f"""
WITH {FACTS_CTES}
SELECT f.order_id, f.customer_id, f.payment_value,
       CASE WHEN f.customer_id IS NULL THEN 'no_customer_id'
            WHEN f.customer_id NOT IN (SELECT customer_id FROM customer_records WHERE customer_id IS NOT NULL)
                THEN 'unknown_customer'
            ELSE 'no_person' END AS reason
FROM order_facts f WHERE f.customer_unique_id IS NULL"""
UNPAID_DELIVERED_ORDERS = f"""
SELECT order_id, customer_id, {_ts("order_purchase_timestamp")} AS order_purchase_timestamp
FROM purchase_orders
WHERE order_status = 'delivered' AND order_id NOT IN (SELECT order_id FROM order_payments WHERE order_id IS NOT NULL)"""
PAYMENT_ITEM_MISMATCH = f"""
WITH {FACTS_CTES}
SELECT DISTINCT order_id, payment_value, total_price, total_freight,
       CAST(payment_value - (total_price + total_freight) AS DECIMAL(29,2)) AS difference
FROM order_facts
WHERE order_id IN (SELECT order_id FROM order_lines) AND payment_value <> total_price + total_freight"""
CONFLICTING_CUSTOMER_RECORDS = f"""
WITH {CUSTOMERS_CLEAN_CTE},
v AS (
    SELECT customer_id, count(*) AS versions
    FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_city, customer_state FROM customer_records)
    GROUP BY customer_id HAVING count(*) >= 2
)
SELECT v.customer_id, CAST(v.versions AS BIGINT) AS versions, c.customer_unique_id AS kept_person,
       c.customer_state AS kept_state
FROM v JOIN customers_clean c ON c.customer_id = v.customer_id"""
MULTI_STATE_PERSONS = f"""
WITH {CUSTOMERS_CLEAN_CTE}
SELECT customer_unique_id, CAST(count(customer_id) AS BIGINT) AS accounts,
       CAST(count(DISTINCT customer_state) AS BIGINT) AS states
FROM customers_clean WHERE customer_unique_id IS NOT NULL AND customer_state IS NOT NULL
GROUP BY customer_unique_id HAVING count(DISTINCT customer_state) >= 2"""
REPEATED_ORDER_ROWS = """
WITH v AS (SELECT *, count(*) AS copies FROM purchase_orders GROUP BY ALL)
SELECT order_id, CAST(sum(copies) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS versions,
       CAST(sum(CASE WHEN order_status = 'delivered' THEN copies ELSE 0 END) AS BIGINT) AS delivered_rows
FROM v GROUP BY order_id HAVING sum(copies) > 1"""
RAW_CSV_INGEST = """
SELECT """ + ", ".join(
    f"CASE WHEN {c} IN ('NA', 'N/A', 'NULL', 'null', 'None', 'nan', '') THEN NULL ELSE {c} END AS {c}"
    for c in ("order_id", "customer_id", "order_status") + _TS_COLS
) + ", ingested_at FROM purchase_orders"


def _columns(ddl: str) -> list[str]:
    return [part.strip().split(" ", 1)[0] for part in ddl.split(",")]


_PAYMENT_COLS = _columns(
    "order_id string, payment_sequential int, payment_type string, payment_installments int, "
    "payment_value string, ingested_at timestamp_ntz"
)
_LINE_COLS = _columns(
    "order_id string, order_item_id int, product_id string, seller_id string, "
    "shipping_limit_date string, price string, freight_value string"
)
NULL_COUNTS = f"WITH {FACTS_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_count FROM {table}"
    for table, cols in (
        ("order_payments", _PAYMENT_COLS),
        ("order_lines", _LINE_COLS),
        ("order_facts", [c.strip() for c in _FACT_COLS.split(",")]),
    )
    for col in cols
)

# Columns a refresh reads per raw table, and whether each is required.
_INPUT_COLUMNS = (
    ("customer_records", "customer_id", True),
    ("customer_records", "customer_unique_id", True),
    ("customer_records", "customer_state", True),
    ("purchase_orders", "order_id", True),
    ("purchase_orders", "customer_id", True),
    ("purchase_orders", "order_purchase_timestamp", True),
    ("purchase_orders", "order_status", False),
    ("purchase_orders", "order_approved_at", False),
    ("purchase_orders", "order_delivered_carrier_date", False),
    ("purchase_orders", "order_delivered_customer_date", False),
    ("purchase_orders", "order_estimated_delivery_date", False),
    ("order_payments", "order_id", True),
    ("order_payments", "payment_value", True),
    ("order_payments", "payment_type", False),
    ("order_lines", "order_id", True),
    ("order_lines", "price", False),
    ("order_lines", "freight_value", False),
)
INPUT_SCHEMA_VALIDATION = (
    "WITH wanted(table_name, column_name, required) AS (VALUES "
    + ", ".join(f"('{t}', '{c}', {str(r).upper()})" for t, c, r in _INPUT_COLUMNS)
    + """)
SELECT w.table_name, w.column_name, w.required,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = w.table_name AND c.column_name = w.column_name) AS present
FROM wanted w"""
)

_DATED_CTES = f"""{FACTS_CTES},
dated AS (
    SELECT *, order_purchase_timestamp AS ts, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
    FROM order_facts WHERE order_purchase_timestamp IS NOT NULL
)"""
CUSTOMER_LIFETIME_GAPS = f"""
WITH {_DATED_CTES},
purchases AS (
    SELECT customer_unique_id, order_id, min(ts) AS ts FROM dated WHERE customer_unique_id IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT customer_unique_id, date_sub('day', lag(ts) OVER (PARTITION BY customer_unique_id ORDER BY ts), ts) AS gap FROM purchases
)
SELECT customer_unique_id, count(*) AS purchases, median(gap) AS median_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY customer_unique_id HAVING count(*) >= 2"""
PURCHASE_RETENTION = f"""
WITH {_DATED_CTES},
started AS (
    SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS first_month FROM dated WHERE customer_unique_id IS NOT NULL
),
sizes AS (SELECT first_month, count(DISTINCT customer_unique_id) AS group_persons FROM started GROUP BY first_month)
SELECT first_month, CAST(date_diff('month', first_month, month) AS INTEGER) AS months_since, any_value(group_persons) AS group_persons,
       count(DISTINCT customer_unique_id) AS active_persons,
       count(DISTINCT customer_unique_id) / any_value(group_persons) AS retention, sum(payment_value) AS Revenue
FROM started JOIN sizes USING (first_month) GROUP BY first_month, month"""
STATE_TREND_SHARE = f"""
WITH {_DATED_CTES}
SELECT month, customer_state, sum(payment_value) AS Revenue,
       CASE WHEN sum(sum(payment_value)) OVER (PARTITION BY month) <> 0
            THEN CAST(sum(payment_value) AS DOUBLE) / CAST(sum(sum(payment_value)) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM dated GROUP BY month, customer_state"""
DELIVERY_PERFORMANCE = f"""
WITH {CUSTOMERS_CLEAN_CTE},
timed AS (
    SELECT customer_id, {_ts("order_purchase_timestamp")} AS bought, {_ts("order_delivered_customer_date")} AS arrived,
           {_ts("order_estimated_delivery_date")} AS promised
    FROM ({ORDER_STATUS_UPSERT}) WHERE order_status = 'delivered'
)
SELECT customer_state, count(*) AS orders, count(*) FILTER (CAST(arrived AS DATE) > CAST(promised AS DATE)) AS late_orders,
       count(*) FILTER (CAST(arrived AS DATE) > CAST(promised AS DATE)) / count(*) AS late_share,
       avg(date_diff('second', bought, arrived)) / 86400 AS mean_days
FROM timed LEFT JOIN customers_clean USING (customer_id)
WHERE bought IS NOT NULL AND arrived IS NOT NULL AND promised IS NOT NULL GROUP BY customer_state"""
SELLER_CONCENTRATION = f"""
WITH {FACTS_CTES},
sellers AS (
    SELECT seller_id, count(*) AS line_count, CAST(sum(COALESCE({_amount("price")}, 0)) AS DECIMAL(38,2)) AS revenue
    FROM order_lines WHERE order_id IN (SELECT order_id FROM order_facts) GROUP BY seller_id
)
SELECT seller_id, line_count, revenue, line_count / sum(line_count) OVER () AS line_share,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS revenue_share,
       seller_id = '5e11e7000000000000000000000beef1' AS is_in_house
FROM sellers"""
LATE_ARRIVAL_PROFILE = f"""
WITH order_rows AS (SELECT order_id, ingested_at, {_ts("order_purchase_timestamp")} AS bought FROM purchase_orders),
arrivals AS (
    SELECT 'purchase_orders' AS table_name, ingested_at, bought FROM order_rows
    UNION ALL
    SELECT 'order_payments', p.ingested_at, (SELECT min(bought) FROM order_rows o WHERE o.order_id = p.order_id) FROM order_payments p
),
bands AS (
    SELECT table_name, CAST(floor((epoch_us(ingested_at) - epoch_us(bought)) / 86400000000) AS INTEGER) AS delay_days, count(*) AS row_count
    FROM arrivals GROUP BY ALL
)
SELECT *, CASE WHEN delay_days IS NOT NULL THEN
    COALESCE((SELECT sum(row_count) FROM bands b WHERE b.table_name = a.table_name AND b.delay_days > a.delay_days), 0) END AS later_rows
FROM bands a"""
REVENUE_RECONCILIATION = f"""
WITH {FACTS_CTES},
judged AS (
    SELECT order_id, payment_value AS paid, (SELECT count(*) FROM order_payments r WHERE r.order_id = p.order_id) AS payment_rows,
           CASE WHEN order_id NOT IN (SELECT order_id FROM purchase_orders) THEN 'unknown_order'
                WHEN order_id NOT IN (SELECT order_id FROM order_facts) THEN 'not_delivered'
                WHEN order_id NOT IN (SELECT order_id FROM order_facts WHERE customer_unique_id IS NOT NULL) THEN 'no_person'
                ELSE 'scored' END AS outcome,
           COALESCE((SELECT sum(f.payment_value) FROM order_facts f WHERE f.order_id = p.order_id), 0) AS reported
    FROM payments_agg p
)
SELECT outcome, count(*) AS orders, sum(payment_rows) AS payment_rows, sum(paid) AS paid, sum(reported) AS reported FROM judged GROUP BY outcome"""
REPORT_CUBE = f"""
WITH {RFM_CTES},
placed AS (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, f.customer_state, r.Segment, f.customer_unique_id, f.payment_value
    FROM order_facts f LEFT JOIN rfm r USING (customer_unique_id) WHERE order_purchase_timestamp IS NOT NULL
)
SELECT month, customer_state, Segment, grouping(month) = 0 AS by_month, grouping(customer_state) = 0 AS by_state,
       grouping(Segment) = 0 AS by_segment, sum(payment_value) AS Revenue, count(*) AS Orders, count(DISTINCT customer_unique_id) AS persons
FROM placed GROUP BY CUBE (month, customer_state, Segment)"""
#: The facts of exports without a status, a freight or a sequence column.
REFRESH_FROM_PLAIN_EXPORTS = ORDER_FACTS.replace("WHERE order_status = 'delivered'", "").replace(_amount("freight_value"), "0")

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {FACTS_CTES},
held AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IN (SELECT order_id FROM order_facts)),
sizes AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together, count(*) / any_value(s.orders) AS share,
       count(*) / any_value(s.orders) / (any_value(o.orders) / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
JOIN sizes s ON s.product_id = a.product_id JOIN sizes o ON o.product_id = b.product_id
GROUP BY a.product_id, b.product_id"""
LINKED_PERSONS = f"""
WITH RECURSIVE recorded AS (
    SELECT DISTINCT customer_id, NULLIF(trim(customer_unique_id, {_WS}), '') AS person FROM customer_records
    WHERE NULLIF(trim(customer_unique_id, {_WS}), '') IS NOT NULL
),
links AS (SELECT a.person, b.person AS other, a.customer_id FROM recorded a JOIN recorded b ON a.customer_id = b.customer_id AND a.person <> b.person),
reached AS (SELECT person, person AS other FROM links UNION SELECT r.person, l.other FROM reached r JOIN links l ON l.person = r.other)
SELECT r.person AS customer_unique_id, min(r.other) AS group_id, count(*) AS group_persons,
       (SELECT count(DISTINCT customer_id) FROM links l WHERE l.person = r.person) AS shared_accounts
FROM reached r GROUP BY r.person"""
REVENUE_RESTATEMENTS = f"""
WITH arrivals AS (
    SELECT DISTINCT CAST(ingested_at AS DATE) AS arrival_date FROM purchase_orders UNION SELECT CAST(ingested_at AS DATE) FROM order_payments
),
paid AS (SELECT order_id, CAST(ingested_at AS DATE) AS day, COALESCE({_amount("payment_value")}, 0) AS amount FROM order_payments),
bought AS (
    SELECT order_id, CAST(ingested_at AS DATE) AS day, CAST({_ts("order_purchase_timestamp")} AS DATE) AS order_date
    FROM purchase_orders WHERE order_status = 'delivered' AND {_ts("order_purchase_timestamp")} IS NOT NULL
),
known AS (
    SELECT a.arrival_date, b.order_date, b.order_id, any_value(n) AS n, sum(amount) * any_value(n) AS revenue
    FROM arrivals a
    JOIN (SELECT a2.arrival_date, order_id, order_date, count(*) AS n FROM bought JOIN arrivals a2 ON day <= a2.arrival_date GROUP BY ALL) b
        ON a.arrival_date = b.arrival_date
    JOIN paid p ON p.order_id = b.order_id AND p.day <= a.arrival_date
    GROUP BY ALL
),
trend AS (SELECT arrival_date, order_date, sum(revenue) AS revenue, sum(n) AS orders FROM known GROUP BY ALL),
steps AS (
    SELECT arrival_date, order_date, revenue - COALESCE(lag(revenue) OVER w, 0) AS Revenue_change, orders - COALESCE(lag(orders) OVER w, 0) AS Orders_change
    FROM trend WINDOW w AS (PARTITION BY order_date ORDER BY arrival_date)
)
SELECT arrival_date, order_date, CAST(Revenue_change AS DECIMAL(38,2)) AS Revenue_change, Orders_change
FROM steps WHERE Revenue_change <> 0 OR Orders_change <> 0"""
