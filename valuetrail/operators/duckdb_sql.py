"""Plain-SQL statements of what the operators compute, for DuckDB.

Each constant is one self-contained query over the raw tables registered as
views ``raw_customers``, ``raw_orders`` and ``exchange_rates``.  They are an
independent second implementation: the tests run a Spark job and the matching
statement on the same files and compare the results.  Where an operator leaves
a choice open (which quote among duplicates, which version among tied ones)
the statement makes the same documented choice: the smallest rate, and ties
settled by name, email and phone ascending.

DuckDB spellings of the shared rules:

* surrounding Unicode whitespace: ``trim(x, <the 29 characters>)``;
* blank: ``trim(x, ' ') = ''`` (spaces only);
* rounding to cents on the exact binary value: ``printf('%.2f', x)``;
* order-independent sums: through ``DECIMAL(38,6)``.
"""

from __future__ import annotations

from valuetrail.functions.text import BASE_CURRENCY, DEFAULT_EMAIL, UNICODE_WHITESPACE
from valuetrail.operators.quality import CHECKS

_WS = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR trim({x}, ' ') = '')"


def _phone_std(x: str) -> str:
    return rf"nullif(regexp_replace({x}, '\P{{Nd}}', '', 'g'), '')"


def _email_std(x: str) -> str:
    return f"coalesce(nullif({_strip(x)}, ''), '{DEFAULT_EMAIL}')"


def _currency_norm(x: str) -> str:
    return f"coalesce(nullif(upper({_strip(x)}), ''), '{BASE_CURRENCY}')"


def _instant(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN try_cast({t} AS TIMESTAMP) END"
    )


def _leading_day(x: str) -> str:
    h = f"substr(trim({x}, ' '), 1, 10)"
    return f"CASE WHEN regexp_full_match({h}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({h} AS DATE) END"


def _cents(x: str) -> str:
    return f"coalesce(try_cast(printf('%.2f', {x}) AS DOUBLE), {x})"


def _xsum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(38,6))) AS DOUBLE)"


def _xsum0(x: str) -> str:
    return f"coalesce({_xsum(x)}, 0.0)"


_VALID = "(total_amount > 0 AND NOT isnan(total_amount))"

# Rates reduced to one row per key: the smallest rate (NULL only if all are).
_LOOKUP = """lookup AS (
    SELECT currency AS r_cur, date AS r_date, min(rate_to_usd) AS r_rate, true AS r_found
    FROM exchange_rates WHERE currency IS NOT NULL AND date IS NOT NULL
    GROUP BY currency, date)"""

_PRICED = f"""priced AS (
    SELECT o.*, {_currency_norm('o.currency')} AS cur_norm,
           coalesce(l.r_found, false) AS found, l.r_rate AS rate
    FROM raw_orders o LEFT JOIN lookup l
      ON {_currency_norm('o.currency')} = l.r_cur AND o.order_date = l.r_date)"""

_USD = f"""CASE WHEN cur_norm = '{BASE_CURRENCY}' OR NOT found THEN total_amount
         ELSE {_cents('total_amount * rate')} END"""

_USD_NAN_NULL = f"CASE WHEN isnan({_USD}) THEN NULL ELSE {_USD} END"

_FX_CASE = f"""CASE WHEN currency IS NULL THEN 'null_currency'
         WHEN cur_norm = '{BASE_CURRENCY}' THEN 'usd'
         WHEN NOT found THEN 'no_rate'
         WHEN rate IS NULL THEN 'null_rate'
         ELSE 'converted' END"""

_FCT = f"""fct AS (
    SELECT order_id, customer_id, order_date, total_amount, currency, status,
           {_USD_NAN_NULL} AS usd_amount, {_FX_CASE} AS fx_case, cur_norm
    FROM priced WHERE {_VALID})"""

_DIM = f"""std AS (
    SELECT customer_id, full_name, {_email_std('email')} AS email, {_phone_std('phone')} AS phone,
           {_instant('signup_date')} AS ts
    FROM raw_customers),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY ts DESC NULLS LAST, full_name ASC NULLS LAST, email ASC, phone ASC NULLS LAST) AS rn
    FROM std),
dim AS (
    SELECT customer_id, full_name, email, phone, strftime(ts, '%Y-%m-%d') AS signup_date
    FROM ranked WHERE rn = 1)"""

_TOTALS = f"""totals AS (
    SELECT customer_id, count(order_id) AS n, sum(CAST(usd_amount AS DECIMAL(38,6))) AS v
    FROM fct WHERE customer_id IS NOT NULL GROUP BY customer_id),
report AS (
    SELECT d.customer_id, d.full_name, d.signup_date,
           coalesce(t.n, 0) AS total_orders_placed,
           coalesce(CAST(t.v AS DOUBLE), 0.0) AS lifetime_value_usd,
           strftime({_leading_day('d.signup_date')}, '%Y-%m') AS customer_cohort
    FROM dim d LEFT JOIN totals t ON d.customer_id = t.customer_id)"""

_CLEAN = f"WITH {_LOOKUP},\n{_PRICED},\n{_FCT},\n{_DIM},\n{_TOTALS}\n"

_ORPHAN_FLAG = """known AS (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)"""

_RATE_KEYS = """keys AS (SELECT DISTINCT currency AS q_cur, date AS q_date FROM exchange_rates
    WHERE currency IS NOT NULL AND date IS NOT NULL)"""

# ----------------------------------------------------------------- sources

SCAN_CUSTOMERS = "SELECT customer_id, full_name, email, phone, signup_date FROM raw_customers"
SCAN_ORDERS = "SELECT order_id, customer_id, order_date, total_amount, currency, status FROM raw_orders"
SCAN_EXCHANGE_RATES = "SELECT currency, rate_to_usd, date FROM exchange_rates"

# ----------------------------------------------------------------- columns

STANDARDIZE_PHONE = f"SELECT customer_id, phone, {_phone_std('phone')} AS phone_std FROM raw_customers"
STANDARDIZE_EMAIL = f"SELECT customer_id, email, {_email_std('email')} AS email_std FROM raw_customers"
PARSE_SIGNUP_DATE = (
    f"SELECT customer_id, signup_date, {_instant('signup_date')} AS signup_ts FROM raw_customers"
)
FORMAT_SIGNUP_DATE = (
    f"SELECT customer_id, signup_date, strftime({_instant('signup_date')}, '%Y-%m-%d') AS signup_day "
    "FROM raw_customers"
)
SIGNUP_COHORT = (
    f"SELECT customer_id, signup_date, strftime({_instant('signup_date')}, '%Y-%m') AS cohort "
    "FROM raw_customers"
)
NORMALIZE_CURRENCY = f"SELECT order_id, currency, {_currency_norm('currency')} AS currency_norm FROM raw_orders"
ROUND_TO_CENTS = (
    f"SELECT order_id, total_amount, {_cents('total_amount')} AS amount_cents FROM raw_orders "
    "WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)"
)
FX_RATE_LOOKUP = (
    f"WITH {_LOOKUP},\n{_PRICED}\n"
    "SELECT order_id, customer_id, order_date, total_amount, currency, status, "
    "found AS rate_found, rate AS rate_to_usd FROM priced"
)
CONVERT_TO_USD = (
    f"WITH {_LOOKUP},\n{_PRICED}\n"
    f"SELECT order_id, currency, order_date, total_amount, {_USD_NAN_NULL} AS usd_amount FROM priced "
    "WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)"
)

# ----------------------------------------------------------------- cleaning

FILTER_VALID_ORDERS = f"SELECT * FROM raw_orders WHERE {_VALID}"
QUARANTINE_REJECTED_ORDERS = """SELECT * FROM (
    SELECT *, CASE WHEN total_amount IS NULL THEN 'missing' WHEN isnan(total_amount) THEN 'not_a_number'
                   WHEN total_amount = 0 THEN 'zero' WHEN total_amount < 0 THEN 'negative' END AS reason
    FROM raw_orders) WHERE reason IS NOT NULL"""
DEDUP_LATEST_CUSTOMER = f"""SELECT customer_id, full_name, email, phone, signup_date FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_instant('signup_date')} DESC NULLS LAST,
        full_name ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST, signup_date ASC NULLS LAST) AS rn
    FROM raw_customers) WHERE rn = 1"""
CLEAN_CUSTOMERS = f"WITH {_DIM}\nSELECT * FROM dim"
CLEAN_ORDERS = (
    f"WITH {_LOOKUP},\n{_PRICED},\n{_FCT}\n"
    "SELECT order_id, customer_id, order_date, total_amount, currency, status, usd_amount FROM fct"
)
DISTINCT_CUSTOMER_IDS = "SELECT DISTINCT customer_id FROM raw_customers"
CUSTOMER_VERSIONS = f"""SELECT customer_id, full_name, email, phone, signup_date,
    count(*) OVER (PARTITION BY customer_id) AS versions,
    CAST(dense_rank() OVER (PARTITION BY customer_id ORDER BY {_instant('signup_date')} DESC NULLS LAST) AS INTEGER)
        AS recency_rank
FROM raw_customers"""
CONTACT_HISTORY = f"""SELECT customer_id, count(*) AS versions,
    count(DISTINCT {_phone_std('phone')}) AS phones,
    count(DISTINCT {_email_std('email')}) AS emails,
    count(DISTINCT full_name) AS names
FROM raw_customers GROUP BY customer_id HAVING count(*) > 1"""

# ----------------------------------------------------------------- audit

DQ_DUPLICATE_CUSTOMERS = """SELECT customer_id, count(*) AS row_count,
    string_agg(signup_date, ', ' ORDER BY signup_date) AS signup_dates
FROM raw_customers GROUP BY customer_id HAVING count(*) > 1"""
DQ_MISSING_EMAIL = f"SELECT customer_id, full_name, email FROM raw_customers WHERE {_blank('email')}"
DQ_PHONE_FORMAT = (
    "SELECT customer_id, phone FROM raw_customers "
    "WHERE phone IS NOT NULL AND regexp_matches(phone, '[^0-9]')"
)
DQ_MISSING_PHONE = f"SELECT customer_id, full_name, phone FROM raw_customers WHERE {_blank('phone')}"
DQ_INVALID_AMOUNT = (
    "SELECT order_id, customer_id, total_amount, currency, status FROM raw_orders "
    "WHERE total_amount <= 0 AND NOT isnan(total_amount)"
)
DQ_MISSING_CURRENCY = (
    "SELECT order_id, customer_id, order_date, total_amount, currency FROM raw_orders "
    f"WHERE {_blank('currency')}"
)
DQ_ORPHAN_ORDERS = f"""WITH {_ORPHAN_FLAG}
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount FROM raw_orders o
WHERE o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM known)"""
DQ_MISSING_RATE = f"""WITH {_RATE_KEYS}
SELECT DISTINCT o.order_id, o.currency, o.order_date, o.total_amount FROM raw_orders o
LEFT JOIN keys k ON o.currency = k.q_cur AND o.order_date = k.q_date
WHERE o.currency IS NOT NULL AND o.currency <> '{BASE_CURRENCY}' AND k.q_cur IS NULL"""
DQ_UNCOVERED_CURRENCIES = """SELECT currency AS order_currency FROM raw_orders WHERE currency IS NOT NULL
EXCEPT SELECT currency FROM exchange_rates"""
DQ_MISSING_ORDER_DATE = (
    "SELECT order_id, customer_id, order_date, total_amount FROM raw_orders "
    f"WHERE {_blank('order_date')}"
)

_CHECK_ROWS = [
    (1, "Uniqueness", DQ_DUPLICATE_CUSTOMERS),
    (2, "Completeness", DQ_MISSING_EMAIL),
    (3, "Validity", DQ_PHONE_FORMAT),
    (4, "Completeness", DQ_MISSING_PHONE),
    (5, "Validity", DQ_INVALID_AMOUNT),
    (6, "Completeness", DQ_MISSING_CURRENCY),
    (7, "Referential integrity", DQ_ORPHAN_ORDERS),
    (8, "Consistency", DQ_MISSING_RATE),
    (9, "Consistency", DQ_UNCOVERED_CURRENCIES),
    (10, "Completeness", DQ_MISSING_ORDER_DATE),
]

_DESCRIPTIONS = {c.check_id: c.description for c in CHECKS}

DQ_SUMMARY = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS check_id, '{d}' AS dimension, '{_DESCRIPTIONS[i]}' AS description, "
    f"count(*) AS row_count FROM ({q})"
    for i, d, q in _CHECK_ROWS
)

_VIOLATION_COLUMNS = [
    ("customer_id", "BIGINT"), ("full_name", "VARCHAR"), ("email", "VARCHAR"), ("phone", "VARCHAR"),
    ("row_count", "BIGINT"), ("signup_dates", "VARCHAR"), ("order_id", "BIGINT"), ("order_date", "VARCHAR"),
    ("total_amount", "DOUBLE"), ("currency", "VARCHAR"), ("status", "VARCHAR"), ("order_currency", "VARCHAR"),
]
_VIOLATION_HAS = {
    1: {"customer_id", "row_count", "signup_dates"},
    2: {"customer_id", "full_name", "email"},
    3: {"customer_id", "phone"},
    4: {"customer_id", "full_name", "phone"},
    5: {"order_id", "customer_id", "total_amount", "currency", "status"},
    6: {"order_id", "customer_id", "order_date", "total_amount", "currency"},
    7: {"order_id", "customer_id", "order_date", "total_amount"},
    8: {"order_id", "currency", "order_date", "total_amount"},
    9: {"order_currency"},
    10: {"order_id", "customer_id", "order_date", "total_amount"},
}
DQ_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS check_id, '{d}' AS dimension, "
    + ", ".join(
        (f"CAST({c} AS {t}) AS {c}" if c in _VIOLATION_HAS[i] else f"CAST(NULL AS {t}) AS {c}")
        for c, t in _VIOLATION_COLUMNS
    )
    + f" FROM ({q})"
    for i, d, q in _CHECK_ROWS
)

_ORDER_FLAGS = f"""WITH {_ORPHAN_FLAG}, {_RATE_KEYS},
flags AS (
    SELECT o.order_id, o.customer_id, o.order_date,
        coalesce(o.total_amount <= 0 AND NOT isnan(o.total_amount), false) AS invalid_amount,
        {_blank('o.currency')} AS missing_currency,
        (o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM known)) AS orphan,
        (o.currency IS NOT NULL AND o.currency <> '{BASE_CURRENCY}' AND NOT EXISTS (
            SELECT 1 FROM keys k WHERE k.q_cur = o.currency AND k.q_date = o.order_date)) AS missing_rate,
        {_blank('o.order_date')} AS missing_order_date,
        NOT coalesce(o.total_amount > 0 AND NOT isnan(o.total_amount), false) AS rejected
    FROM raw_orders o)
"""
DQ_ORDER_FLAGS = _ORDER_FLAGS + (
    "SELECT order_id, customer_id, invalid_amount, missing_currency, orphan, missing_rate, "
    "missing_order_date, rejected FROM flags"
)
DQ_ORDER_TREND = _ORDER_FLAGS + f"""SELECT strftime({_leading_day('order_date')}, '%Y-%m') AS order_month,
    count(*) AS order_rows, count_if(invalid_amount) AS invalid_amount,
    count_if(missing_currency) AS missing_currency, count_if(orphan) AS orphan,
    count_if(missing_rate) AS missing_rate, count_if(missing_order_date) AS missing_order_date
FROM flags GROUP BY 1"""
CUSTOMER_QUALITY_FLAGS = f"""SELECT customer_id, count(*) AS versions,
    bool_or({_blank('email')}) AS missing_email,
    bool_or(phone IS NOT NULL AND regexp_matches(phone, '[^0-9]')) AS bad_phone,
    bool_or({_blank('phone')}) AS missing_phone,
    count(*) > 1 AS duplicate
FROM raw_customers GROUP BY customer_id"""
DQ_DUPLICATE_ORDERS = """SELECT order_id, sum(n) AS row_count, count(*) AS distinct_rows FROM (
    SELECT order_id, customer_id, order_date, total_amount, currency, status, count(*) AS n
    FROM raw_orders GROUP BY ALL) GROUP BY order_id HAVING sum(n) > 1"""
DQ_DUPLICATE_RATES = """SELECT currency, date, count(*) AS row_count, count(DISTINCT rate_to_usd) AS distinct_rates,
    min(rate_to_usd) AS min_rate, max(rate_to_usd) AS max_rate
FROM exchange_rates GROUP BY currency, date HAVING count(*) > 1"""
RATE_COVERAGE = """SELECT currency, sum(n) AS quote_rows, count(date) AS quote_days,
    min(date) AS first_date, max(date) AS last_date, sum(nulls) AS null_rates,
    count_if(date IS NOT NULL AND n > 1) AS repeated_days
FROM (SELECT currency, date, count(*) AS n, count_if(rate_to_usd IS NULL) AS nulls
      FROM exchange_rates GROUP BY currency, date) GROUP BY currency"""
VALIDATE_SIGNUP_DATES = f"""SELECT customer_id, signup_date FROM raw_customers
WHERE signup_date IS NOT NULL AND trim(signup_date, ' ') <> '' AND ({_instant('signup_date')}) IS NULL"""

# ----------------------------------------------------------------- reports

CLV_REPORT = _CLEAN + (
    "SELECT customer_id, full_name, total_orders_placed, lifetime_value_usd, customer_cohort "
    "FROM report ORDER BY lifetime_value_usd DESC, customer_id"
)
CUSTOMER_ORDER_TOTALS = _CLEAN + (
    "SELECT customer_id, full_name, signup_date, total_orders_placed, lifetime_value_usd FROM report"
)
SORT_BY_LIFETIME_VALUE = CUSTOMER_ORDER_TOTALS + " ORDER BY lifetime_value_usd DESC, customer_id"
CUSTOMER_ORDERS = _CLEAN + """SELECT d.customer_id, d.full_name, d.signup_date, f.order_id, f.order_date,
    f.total_amount, f.currency, f.status, f.usd_amount
FROM dim d LEFT JOIN fct f ON d.customer_id = f.customer_id"""
TOP_CUSTOMERS_BY_CLV = _CLEAN + """SELECT customer_id, full_name, total_orders_placed, lifetime_value_usd,
    customer_cohort, CAST(row_number() OVER (ORDER BY lifetime_value_usd DESC, customer_id) AS INTEGER) AS value_rank
FROM report ORDER BY value_rank LIMIT 100"""
CLV_DECILES = _CLEAN + """SELECT customer_id, lifetime_value_usd,
    CAST(ntile(10) OVER (ORDER BY lifetime_value_usd DESC, customer_id) AS INTEGER) AS decile FROM report"""
COHORT_SUMMARY = _CLEAN + f"""SELECT customer_cohort, count(*) AS customers,
    count_if(total_orders_placed > 0) AS buyers, sum(total_orders_placed) AS orders,
    {_xsum0('lifetime_value_usd')} AS lifetime_value_usd,
    {_xsum0('lifetime_value_usd')} / count(*) AS avg_value_usd
FROM report GROUP BY customer_cohort"""
COHORT_REPEAT_RATE = _CLEAN + """SELECT customer_cohort, count(*) AS customers,
    count_if(total_orders_placed >= 2) AS repeat_customers,
    count_if(total_orders_placed >= 2) / count(*) AS repeat_rate
FROM report GROUP BY customer_cohort"""
COHORT_MONTH_REVENUE = _CLEAN + f"""SELECT strftime({_leading_day('d.signup_date')}, '%Y-%m') AS customer_cohort,
    strftime({_leading_day('f.order_date')}, '%Y-%m') AS order_month,
    count(*) AS orders, count(DISTINCT f.customer_id) AS customers, {_xsum0('f.usd_amount')} AS usd_value
FROM fct f JOIN dim d ON f.customer_id = d.customer_id GROUP BY 1, 2"""
CUSTOMER_ORDER_SPAN = _CLEAN + f"""SELECT customer_id, count(*) AS dated_orders,
    strftime(min(day), '%Y-%m-%d') AS first_order_day, strftime(max(day), '%Y-%m-%d') AS last_order_day,
    CAST(datediff('day', min(day), max(day)) AS INTEGER) AS span_days
FROM (SELECT f.customer_id, {_leading_day('f.order_date')} AS day FROM fct f
      WHERE f.customer_id IN (SELECT customer_id FROM dim))
WHERE day IS NOT NULL GROUP BY customer_id"""
REVENUE_BY_STATUS = _CLEAN + f"SELECT status, count(*) AS orders, {_xsum0('usd_amount')} AS usd_value FROM fct GROUP BY status"
DAILY_USD_REVENUE = _CLEAN + f"""SELECT order_date, count(*) AS orders, {_xsum0('usd_amount')} AS usd_value,
    count_if(usd_amount IS NULL) AS unpriced_orders FROM fct GROUP BY order_date"""
REVENUE_BY_CURRENCY = _CLEAN + f"""SELECT cur_norm AS currency_norm, count(*) AS orders,
    {_xsum('total_amount')} AS local_amount, {_xsum0('usd_amount')} AS usd_value,
    count_if(fx_case = 'converted' AND usd_amount IS NOT NULL) AS converted_orders
FROM fct GROUP BY cur_norm"""
FX_MATCH_BREAKDOWN = _CLEAN + f"""SELECT c.fx_case, count(f.fx_case) AS orders,
    {_xsum0('f.total_amount')} AS local_amount, {_xsum0('f.usd_amount')} AS usd_value
FROM (VALUES ('null_currency'), ('usd'), ('no_rate'), ('null_rate'), ('converted')) c(fx_case)
LEFT JOIN fct f ON f.fx_case = c.fx_case GROUP BY c.fx_case"""
ORPHAN_ORDER_REVENUE = _CLEAN + f"""SELECT customer_id, count(*) AS orders, {_xsum0('usd_amount')} AS usd_value
FROM fct WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim WHERE customer_id IS NOT NULL)
GROUP BY customer_id"""
REPORT_RECONCILIATION = _CLEAN + f"""SELECT
    (SELECT count(*) FROM fct) AS fct_rows,
    (SELECT {_xsum0('usd_amount')} FROM fct) AS fct_usd,
    (SELECT {_xsum0('lifetime_value_usd')} FROM report) AS report_usd,
    (SELECT {_xsum0('usd_amount')} FROM fct WHERE customer_id IS NULL
        OR customer_id NOT IN (SELECT customer_id FROM dim WHERE customer_id IS NOT NULL)) AS orphan_usd,
    (SELECT count(*) FROM fct WHERE usd_amount IS NULL) AS null_usd_rows"""
CUSTOMER_MONTHLY_RETENTION = _CLEAN.rstrip() + f""",
months AS (SELECT DISTINCT customer_id, date_trunc('month', {_leading_day('order_date')}) AS m FROM fct
           WHERE customer_id IS NOT NULL AND ({_leading_day('order_date')}) IS NOT NULL),
cohorts AS (SELECT customer_id, date_trunc('month', {_leading_day('signup_date')}) AS c FROM dim
            WHERE ({_leading_day('signup_date')}) IS NOT NULL),
sizes AS (SELECT c, count(*) AS n FROM cohorts GROUP BY c)
SELECT strftime(c, '%Y-%m') AS customer_cohort, CAST(datediff('month', c, m) AS INTEGER) AS months_since_signup,
       n AS cohort_customers, count(*) AS active_customers, count(*) / n AS retention_rate
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (c)
GROUP BY c, datediff('month', c, m), n"""
NO_RATE_EXPOSURE = f"""WITH {_LOOKUP},
{_PRICED},
missed AS (
    SELECT cur_norm AS currency, {_leading_day('order_date')} AS day, total_amount FROM priced
    WHERE {_VALID} AND ({_FX_CASE}) = 'no_rate'),
quotes AS (
    SELECT currency, {_leading_day('date')} AS day, min(rate_to_usd) AS q FROM exchange_rates
    WHERE currency IS NOT NULL AND rate_to_usd IS NOT NULL AND NOT isnan(rate_to_usd)
      AND ({_leading_day('date')}) IS NOT NULL
    GROUP BY 1, 2),
earlier AS (
    SELECT k.currency, k.day,
           (SELECT arg_max(x.q, x.day) FROM quotes x WHERE x.currency = k.currency AND x.day <= k.day) AS r
    FROM (SELECT DISTINCT currency, day FROM missed WHERE day IS NOT NULL) k)
SELECT currency AS currency_norm, count(*) AS orders, {_xsum('total_amount')} AS passed_through_usd,
       {_xsum0(_cents('total_amount * r'))} AS asof_usd_value, count_if(r IS NULL) AS unestimated_orders
FROM missed LEFT JOIN earlier USING (currency, day) GROUP BY currency"""
CUSTOMER_RFM_SCORES = _CLEAN.rstrip() + f""",
dated AS (SELECT customer_id, {_leading_day('order_date')} AS day, usd_amount FROM fct
          WHERE customer_id IS NOT NULL AND ({_leading_day('order_date')}) IS NOT NULL
            AND customer_id IN (SELECT customer_id FROM dim WHERE customer_id IS NOT NULL)),
measures AS (
    SELECT customer_id,
           datediff('day', max(day), (SELECT max({_leading_day('order_date')}) FROM fct)) AS recency_days,
           count(*) AS frequency, {_xsum0('usd_amount')} AS monetary_usd
    FROM dated GROUP BY customer_id),
scored AS (
    SELECT *,
           CAST((5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // count(*) OVER () + 1 AS INTEGER) AS r_score,
           CAST((5 * (rank() OVER (ORDER BY frequency) - 1)) // count(*) OVER () + 1 AS INTEGER) AS f_score,
           CAST((5 * (rank() OVER (ORDER BY monetary_usd) - 1)) // count(*) OVER () + 1 AS INTEGER) AS m_score
    FROM measures)
SELECT customer_id, recency_days, frequency, monetary_usd, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell
FROM scored"""
