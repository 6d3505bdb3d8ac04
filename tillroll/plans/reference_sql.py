"""Reference SQL for the batch reports, written independently of the Spark code.

Each constant is a complete DuckDB query over views named after the input
tables (``sale_feed``, ``register_lines``).  Tests run them next to the
Spark jobs and compare results; money is rounded with integer arithmetic
(half-up to 6 places, then to 2) so no floating point enters the check.
"""

UNIDENTIFIED_SQL = "'Não Identificado'"

_DECODED = r"""
feed AS (
  SELECT feed_file, line_no, received_at, value,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM sale_feed
), feed_fields AS (
  SELECT *, trim(substring(line, 1, 5), ' ') AS f_sale, trim(substring(line, 6, 5), ' ') AS f_cust,
         trim(substring(line, 11, 5), ' ') AS f_prod, trim(substring(line, 16, 8), ' ') AS f_amt,
         substring(line, 24, 8) AS f_date
  FROM feed
), decoded AS (
  SELECT feed_file, line_no, received_at, value, line,
    CASE WHEN regexp_full_match(f_sale, '[+-]?[0-9]+') THEN TRY_CAST(f_sale AS INTEGER) END AS sale_id,
    CASE WHEN regexp_full_match(f_cust, '[+-]?[0-9]+') THEN TRY_CAST(f_cust AS INTEGER) END AS customer_id,
    CASE WHEN regexp_full_match(f_prod, '[+-]?[0-9]+') THEN TRY_CAST(f_prod AS INTEGER) END AS product_id,
    CAST(CAST(CASE WHEN regexp_full_match(f_amt, '[+-]?[0-9]+') THEN TRY_CAST(f_amt AS INTEGER) END
              AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS amount,
    CASE WHEN regexp_full_match(f_date, '[0-9]{8}') THEN CAST(try_strptime(f_date, '%Y%m%d') AS DATE) END
      AS sale_date
  FROM feed_fields
)"""

_REGISTER = r"""
reg_text AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM register_lines WHERE line_no > 1
), reg_fields AS (
  SELECT file_name, line_no, text,
    list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND suffix(f, '"')
                     THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END) AS f
  FROM reg_text WHERE length(text) > 0
), reg AS (
  SELECT file_name, line_no, text,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS customer_id,
    nullif(f[2], '') AS name, nullif(f[3], '') AS birth_date, len(f) AS n_fields,
    CAST(strptime(regexp_extract(file_name, 'register_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS file_date
  FROM reg_fields
)"""


def _avg(s: str, n: str) -> str:
    """Mean of a decimal sum over a count, half-up to 6 places then to 2, in integers."""
    cents = f"CAST(round({s} * 100) AS HUGEINT)"
    micro = f"(sign({cents}) * ((2 * abs({cents}) * 10000 + {n}) // (2 * {n})))"
    c2 = f"(sign({micro}) * ((2 * abs({micro}) + 10000) // 20000))"
    return f"CASE WHEN {n} > 0 THEN CAST(CAST({c2} AS DOUBLE) / 100 AS DECIMAL(11,2)) END"


def _metrics(amount: str = "amount", sale_id: str = "sale_id", total_type: str = "DECIMAL(21,2)") -> str:
    return (f"CAST(sum({amount}) AS {total_type}) AS total_amount, count({sale_id}) AS sale_count, "
            f"{_avg(f'sum({amount})', f'count({amount})')} AS avg_ticket")


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


SALES_DECODE_SQL = _with(_DECODED) + """
SELECT sale_id, customer_id, product_id, amount, sale_date FROM decoded"""

SALES_DECODE_QUARANTINE_SQL = _with(_DECODED) + """
, judged AS (
  SELECT *, CASE
      WHEN length(rtrim(line, ' ')) = 0 THEN 'blank'
      WHEN length(line) < 31 THEN 'short'
      WHEN sale_id IS NULL THEN 'bad_sale_id'
      WHEN customer_id IS NULL THEN 'bad_customer_id'
      WHEN product_id IS NULL THEN 'bad_product_id'
      WHEN amount IS NULL THEN 'bad_amount'
      WHEN sale_date IS NULL THEN 'bad_date' END AS reason
  FROM decoded)
SELECT feed_file, line_no, CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status, reason, value,
       sale_id, customer_id, product_id, amount, sale_date
FROM judged"""

REGISTER_CSV_SCAN_SQL = _with(_REGISTER) + """
SELECT customer_id, name, birth_date FROM reg"""

REGISTER_REJECTS_SQL = _with(_REGISTER) + """
SELECT file_name, line_no, CASE WHEN customer_id IS NULL THEN 'bad_id'
                                WHEN n_fields < 3 THEN 'missing_field'
                                WHEN n_fields > 3 THEN 'extra_field' END AS reason, text AS line
FROM reg WHERE customer_id IS NULL OR n_fields <> 3"""

REGISTER_DUPLICATE_IDS_SQL = _with(_REGISTER) + """
SELECT customer_id, count(*) AS register_rows, count(DISTINCT name) AS distinct_names,
       count(DISTINCT file_name) AS files
FROM reg WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2"""

REGISTER_CURRENT_SQL = _with(_REGISTER) + """
SELECT customer_id, name, birth_date, file_name AS source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_date DESC, file_name DESC, line_no DESC) AS rn
  FROM reg WHERE customer_id IS NOT NULL) WHERE rn = 1"""

_HISTORY = """
per_date AS (
  SELECT customer_id, file_date, name, birth_date FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, file_date ORDER BY file_name DESC, line_no DESC) AS rn
    FROM reg WHERE customer_id IS NOT NULL) WHERE rn = 1
), marked AS (
  SELECT *, lag(name) OVER w AS pn, lag(birth_date) OVER w AS pb, row_number() OVER w AS k
  FROM per_date WINDOW w AS (PARTITION BY customer_id ORDER BY file_date)
), history AS (
  SELECT customer_id, file_date AS valid_from,
         lead(file_date) OVER (PARTITION BY customer_id ORDER BY file_date) AS valid_to, name, birth_date
  FROM marked WHERE k = 1 OR name IS DISTINCT FROM pn OR birth_date IS DISTINCT FROM pb
)"""

REGISTER_NAME_HISTORY_SQL = _with(_REGISTER, _HISTORY) + """
SELECT customer_id, valid_from, valid_to, name, birth_date FROM history"""

_ENRICHED = f"""
enriched AS (
  SELECT d.*, coalesce(r.name, {UNIDENTIFIED_SQL}) AS name, r.customer_id IS NOT NULL AS matched
  FROM decoded d LEFT JOIN reg r ON d.customer_id = r.customer_id AND r.customer_id IS NOT NULL
)"""

SALES_ENRICHED_SQL = _with(_DECODED, _REGISTER, _ENRICHED) + """
SELECT sale_id, customer_id, product_id, amount, sale_date, name FROM enriched"""

SALES_ENRICHED_CODE_LABELS_SQL = _with(_DECODED, _REGISTER, _ENRICHED) + """
SELECT sale_id, customer_id, product_id, amount, sale_date, CASE WHEN matched THEN name END AS name FROM enriched"""

CUSTOMER_DAILY_SUMMARY_SQL = _with(_DECODED, _REGISTER, _ENRICHED) + f"""
SELECT customer_id, name, sale_date, {_metrics()} FROM enriched GROUP BY customer_id, name, sale_date"""

CUSTOMER_DAILY_SUMMARY_CODE_LABELS_SQL = _with(_DECODED, _REGISTER, _ENRICHED) + f"""
SELECT customer_id, CASE WHEN matched THEN name END AS name, sale_date, {_metrics()}
FROM enriched GROUP BY customer_id, CASE WHEN matched THEN name END, sale_date"""

CUSTOMER_DAILY_SUMMARY_CURRENT_SQL = _with(_DECODED, _REGISTER) + f"""
, cur AS (
  SELECT customer_id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_date DESC, file_name DESC, line_no DESC) AS rn
    FROM reg WHERE customer_id IS NOT NULL) WHERE rn = 1
), named AS (
  SELECT d.*, coalesce(c.name, {UNIDENTIFIED_SQL}) AS name FROM decoded d LEFT JOIN cur c ON d.customer_id = c.customer_id)
SELECT customer_id, name, sale_date, {_metrics()} FROM named GROUP BY customer_id, name, sale_date"""

CUSTOMER_DAILY_SUMMARY_ASOF_SQL = _with(_DECODED, _REGISTER, _HISTORY) + f"""
, versions AS (
  SELECT *, valid_from = min(valid_from) OVER (PARTITION BY customer_id) AS is_first FROM history
), named AS (
  SELECT d.*, coalesce(v.name, {UNIDENTIFIED_SQL}) AS name
  FROM decoded d LEFT JOIN versions v ON d.customer_id = v.customer_id AND (
    CASE WHEN d.sale_date IS NULL THEN v.valid_to IS NULL
         ELSE (d.sale_date >= v.valid_from OR v.is_first) AND (v.valid_to IS NULL OR d.sale_date < v.valid_to) END))
SELECT customer_id, name, sale_date, {_metrics()} FROM named GROUP BY customer_id, name, sale_date"""

PRODUCT_DAILY_BALANCE_SQL = _with(_DECODED) + f"""
SELECT product_id, sale_date, {_metrics()} FROM decoded GROUP BY product_id, sale_date"""

DAILY_TOTALS_SQL = _with(_DECODED) + f"""
SELECT sale_date, {_metrics()}, count(DISTINCT customer_id) AS customers FROM decoded GROUP BY sale_date"""

CUSTOMER_MONTH_SUMMARY_SQL = _with(_DECODED, _REGISTER, _ENRICHED) + f"""
SELECT customer_id, name, CAST(date_trunc('month', sale_date) AS DATE) AS month, {_metrics()}
FROM enriched GROUP BY customer_id, name, CAST(date_trunc('month', sale_date) AS DATE)"""

PRODUCT_MONTH_BALANCE_SQL = _with(_DECODED) + f"""
SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, {_metrics()}
FROM decoded GROUP BY product_id, CAST(date_trunc('month', sale_date) AS DATE)"""

CUSTOMER_LIFETIME_TOTALS_SQL = _with(_DECODED) + f"""
SELECT customer_id, {_metrics(total_type='DECIMAL(38,2)')}, min(sale_date) AS first_sale_date,
       max(sale_date) AS last_sale_date, count(DISTINCT sale_date) AS active_days
FROM decoded GROUP BY customer_id"""

PRODUCT_LIFETIME_TOTALS_SQL = _with(_DECODED) + f"""
SELECT product_id, {_metrics(total_type='DECIMAL(38,2)')}, min(sale_date) AS first_sale_date,
       max(sale_date) AS last_sale_date, count(DISTINCT customer_id) AS customers
FROM decoded GROUP BY product_id"""

PRODUCT_CUMULATIVE_BALANCE_SQL = _with(_DECODED) + """
, daily AS (
  SELECT product_id, sale_date, CAST(sum(amount) AS DECIMAL(21,2)) AS daily_total, count(sale_id) AS daily_count
  FROM decoded WHERE product_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY product_id, sale_date)
SELECT product_id, sale_date, daily_total, daily_count,
       CAST(sum(daily_total) OVER w AS DECIMAL(38,2)) AS cumulative_total,
       CAST(sum(daily_count) OVER w AS BIGINT) AS cumulative_count
FROM daily WINDOW w AS (PARTITION BY product_id ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

TOP_CUSTOMERS_PER_DAY_SQL = _with(_DECODED) + """
, totals AS (
  SELECT sale_date, customer_id, CAST(sum(amount) AS DECIMAL(38,2)) AS total FROM decoded
  WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY sale_date, customer_id HAVING sum(amount) IS NOT NULL)
SELECT sale_date, CAST(rank AS INTEGER) AS rank, customer_id, total FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_date ORDER BY total DESC, customer_id) AS rank FROM totals)
WHERE rank <= 10"""

TOP_PRODUCTS_PER_MONTH_SQL = _with(_DECODED) + """
, totals AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, product_id,
         CAST(sum(amount) AS DECIMAL(38,2)) AS total, count(sale_id) AS sale_count FROM decoded
  WHERE sale_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL HAVING sum(amount) IS NOT NULL)
SELECT month, CAST(rank AS INTEGER) AS rank, product_id, total, sale_count FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY total DESC, product_id) AS rank FROM totals)
WHERE rank <= 5"""

LATE_SALES_SQL = _with(_DECODED) + """
, dated AS (SELECT *, CAST(strptime(regexp_extract(feed_file, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS business_day
            FROM decoded)
SELECT feed_file, line_no, sale_date, business_day, CAST(business_day - sale_date AS INTEGER) AS days_late
FROM dated WHERE sale_date IS NOT NULL AND sale_date < business_day"""

FEED_DUPLICATE_LINES_SQL = _with(_DECODED) + """
SELECT line AS line_text, count(*) AS occurrences, count(DISTINCT feed_file) AS files,
       min(received_at) AS first_received_at
FROM decoded WHERE length(rtrim(line, ' ')) > 0 GROUP BY line HAVING count(*) >= 2"""

UNREGISTERED_CUSTOMER_SALES_SQL = _with(_DECODED, _REGISTER) + """
SELECT customer_id, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount, count(sale_id) AS sale_count,
       count(*) AS lines, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM decoded WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM reg WHERE customer_id IS NOT NULL)
GROUP BY customer_id"""

REGISTERED_WITHOUT_SALES_SQL = _with(_DECODED, _REGISTER) + """
SELECT customer_id, count(*) AS register_rows FROM reg
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM decoded WHERE customer_id IS NOT NULL)
GROUP BY customer_id"""

PRODUCT_AMOUNT_QUANTILES_SQL = _with(_DECODED) + """
, ranked AS (
  SELECT product_id, amount, row_number() OVER (PARTITION BY product_id ORDER BY amount) AS r,
         count(*) OVER (PARTITION BY product_id) AS n
  FROM decoded WHERE product_id IS NOT NULL AND amount IS NOT NULL)
SELECT product_id, any_value(n) AS n_amounts,
       max(CASE WHEN r = (n + 1) // 2 THEN amount END) AS median_amount,
       max(CASE WHEN r = (9 * n + 9) // 10 THEN amount END) AS p90_amount
FROM ranked GROUP BY product_id"""

REPORT_RECONCILIATION_SQL = _with(_DECODED, _REGISTER, _ENRICHED) + """
, feed_t AS (SELECT sale_date, CAST(sum(amount) AS DECIMAL(38,2)) AS feed_total FROM decoded GROUP BY sale_date)
, cust_t AS (SELECT sale_date, CAST(sum(amount) AS DECIMAL(38,2)) AS customer_total FROM enriched GROUP BY sale_date)
SELECT f.sale_date, f.feed_total, c.customer_total, f.feed_total AS product_total,
       c.customer_total IS NOT DISTINCT FROM f.feed_total AS customer_matches, true AS product_matches
FROM feed_t f LEFT JOIN cust_t c ON f.sale_date IS NOT DISTINCT FROM c.sale_date"""

FEED_ERROR_SUMMARY_SQL = SALES_DECODE_QUARANTINE_SQL.replace(
    "SELECT feed_file, line_no, CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status, reason, value,\n"
    "       sale_id, customer_id, product_id, amount, sale_date\nFROM judged",
    "SELECT reason, count(*) AS lines, count(DISTINCT feed_file) AS files, min(received_at) AS first_received_at,\n"
    "       max(received_at) AS last_received_at FROM judged WHERE reason IS NOT NULL GROUP BY reason")

FEED_FILE_PROFILE_SQL = SALES_DECODE_QUARANTINE_SQL.replace(
    "SELECT feed_file, line_no, CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status, reason, value,\n"
    "       sale_id, customer_id, product_id, amount, sale_date\nFROM judged",
    """, per_file AS (
  SELECT feed_file, min(received_at) AS received_at, count(*) AS lines,
         count(*) FILTER (WHERE reason = 'blank') AS blank_lines,
         count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined_lines,
         CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount, min(sale_date) AS min_sale_date,
         max(sale_date) AS max_sale_date
  FROM judged GROUP BY feed_file)
SELECT feed_file, CAST(strptime(regexp_extract(feed_file, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS business_day,
       CAST(regexp_extract(feed_file, '_([0-9]+)\\.txt$', 1) AS INTEGER) AS delivery_seq, received_at, lines,
       blank_lines, quarantined_lines, total_amount, min_sale_date, max_sale_date,
       CAST(CAST(timezone('UTC', received_at) AS DATE)
            - CAST(strptime(regexp_extract(feed_file, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS INTEGER) AS delay_days
FROM per_file""")

FEED_RESENT_FILES_SQL = """
WITH files AS (
  SELECT feed_file, regexp_extract(feed_file, '^pos([0-9]+)_', 1) AS store,
         regexp_extract(feed_file, '_([0-9]{8})_', 1) AS bday,
         CAST(regexp_extract(feed_file, '_([0-9]+)\\.txt$', 1) AS INTEGER) AS seq,
         count(*) AS line_count, min(received_at) AS received_at
  FROM sale_feed GROUP BY feed_file
), pairs AS (
  SELECT a.feed_file AS original_file, b.feed_file AS repeat_file, a.line_count, a.received_at AS a_at,
         b.received_at AS b_at
  FROM files a JOIN files b ON a.store = b.store AND a.bday = b.bday AND a.seq < b.seq AND a.line_count = b.line_count
), matches AS (
  SELECT p.original_file, p.repeat_file, count(*) AS m
  FROM pairs p JOIN sale_feed l ON l.feed_file = p.original_file
  JOIN sale_feed r ON r.feed_file = p.repeat_file AND r.line_no = l.line_no AND r.value = l.value
  GROUP BY ALL)
SELECT p.original_file, p.repeat_file, p.line_count,
       CAST(floor((epoch_us(p.b_at) - epoch_us(p.a_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM pairs p JOIN matches m USING (original_file, repeat_file) WHERE m.m = p.line_count"""

_NOT_RESENT = f"feed_file NOT IN (SELECT repeat_file FROM ({FEED_RESENT_FILES_SQL}))"

PRODUCT_DAILY_BALANCE_DEDUP_SQL = _with(_DECODED) + f"""
SELECT product_id, sale_date, {_metrics()} FROM decoded WHERE {_NOT_RESENT} GROUP BY product_id, sale_date"""

CUSTOMER_DAILY_SUMMARY_DEDUP_SQL = _with(_DECODED, _REGISTER, _ENRICHED) + f"""
SELECT customer_id, name, sale_date, {_metrics()} FROM enriched WHERE {_NOT_RESENT}
GROUP BY customer_id, name, sale_date"""

STORE_DAILY_TOTALS_SQL = _with(_DECODED) + f"""
SELECT nullif(regexp_extract(feed_file, '^pos([0-9]+)_([0-9]{{8}})_([0-9]+)\\.txt$', 1), '') AS store_code,
       sale_date, {_metrics()}, count(*) AS lines, count(DISTINCT feed_file) AS files
FROM decoded GROUP BY ALL"""

PRODUCT_WEEKDAY_PROFILE_SQL = _with(_DECODED) + """
, daily AS (SELECT product_id, sale_date, sum(amount) AS day_total, count(*) AS lines FROM decoded
            WHERE product_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
SELECT product_id, CAST(dayofweek(sale_date) + 1 AS INTEGER) AS weekday, count(*) AS dates, sum(lines) AS lines,
       CAST(sum(day_total) AS DECIMAL(38,2)) AS total_amount,
       CAST(round(sum(day_total) / count(day_total), 2) AS DECIMAL(21,2)) AS mean_daily_total
FROM daily GROUP BY ALL"""

SALES_TYPED_LANDING_SQL = _with(_DECODED) + """
SELECT feed_file, line_no, received_at, sale_id, customer_id, product_id, amount, sale_date FROM decoded"""

_FIRST_DELIVERY_JANUARY = _with(_DECODED, _REGISTER) + f"""
, first_delivery AS (SELECT * FROM decoded WHERE regexp_extract(feed_file, '_([0-9]+)\\.txt$', 1) = '1')
, enriched AS (
  SELECT d.*, coalesce(r.name, {UNIDENTIFIED_SQL}) AS name
  FROM first_delivery d LEFT JOIN reg r ON d.customer_id = r.customer_id AND r.customer_id IS NOT NULL)
SELECT customer_id, name, sale_date, {_metrics()} FROM enriched
WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
GROUP BY customer_id, name, sale_date"""

SUMMARY_FULL_OVERWRITE_SQL = _FIRST_DELIVERY_JANUARY

SUMMARY_PARTITION_OVERWRITE_SQL = f"""
SELECT * FROM ({CUSTOMER_DAILY_SUMMARY_SQL})
WHERE sale_date IS NULL OR sale_date NOT BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
UNION ALL
SELECT * FROM ({_FIRST_DELIVERY_JANUARY})"""

SUMMARY_DATE_RANGE_READ_SQL = f"""
SELECT * FROM ({CUSTOMER_DAILY_SUMMARY_SQL}) WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'"""

CUSTOMER_FIRST_PURCHASE_COHORTS_SQL = _with(_DECODED) + """
, monthly AS (
  SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(amount) AS spend, count(*) AS lines
  FROM decoded WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
, tagged AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM monthly)
SELECT cohort_month, month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(*) AS customers, CAST(sum(spend) AS DECIMAL(38,2)) AS total_amount, CAST(sum(lines) AS BIGINT) AS lines
FROM tagged GROUP BY cohort_month, month"""

STORE_DELIVERY_DELAYS_SQL = """
WITH files AS (
  SELECT feed_file, CAST(CAST(timezone('UTC', min(received_at)) AS DATE)
         - CAST(strptime(regexp_extract(feed_file, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS INTEGER) AS delay_days
  FROM sale_feed GROUP BY feed_file)
SELECT nullif(regexp_extract(feed_file, '^pos([0-9]+)_([0-9]{8})_([0-9]+)\\.txt$', 1), '') AS store_code,
       count(*) AS files, count(*) FILTER (WHERE delay_days > 1) AS late_files,
       avg(delay_days) AS mean_delay_days, quantile_cont(delay_days, 0.5) AS median_delay_days,
       quantile_cont(delay_days, 0.9) AS p90_delay_days, max(delay_days) AS max_delay_days
FROM files GROUP BY 1"""

SALES_MONTH_CLOSE_SQL = _with(_DECODED) + """
, moments AS (
  SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
         CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS came
  FROM decoded
), posted AS (
  SELECT *, CASE WHEN came < CAST(sale_month AS TIMESTAMP) + INTERVAL 1 MONTH + INTERVAL 1 DAY THEN sale_month
                 WHEN came < date_trunc('month', came) + INTERVAL 1 DAY
                 THEN CAST(date_trunc('month', came) - INTERVAL 1 MONTH AS DATE)
                 ELSE CAST(date_trunc('month', came) AS DATE) END AS posting_month
  FROM moments
)
SELECT posting_month, sale_month, product_id, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount, count(sale_id) AS sale_count
FROM posted GROUP BY ALL"""

SALES_DAY_COMPLETENESS_SQL = _with(_DECODED) + """
, files AS (
  SELECT DISTINCT regexp_extract(feed_file, '^pos([0-9]+)_', 1) AS store, received_at,
         CAST(strptime(regexp_extract(feed_file, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS day
  FROM sale_feed
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS business_day FROM files
), spans AS (SELECT store, min(day) AS a, max(day) AS b FROM files GROUP BY store
), firsts AS (SELECT store, day, min(received_at) AS came FROM files GROUP BY ALL
), judged AS (
  SELECT business_day, count(s.store) AS expected_stores, count(f.came) AS delivered_stores,
         CASE WHEN count(s.store) > 0 AND count(s.store) = count(f.came) THEN max(f.came) END AS complete_at
  FROM days LEFT JOIN spans s ON business_day BETWEEN s.a AND s.b
  LEFT JOIN firsts f ON f.store = s.store AND f.day = business_day GROUP BY business_day
)
SELECT business_day, expected_stores, delivered_stores, complete_at,
  (SELECT CAST(sum(amount) AS DECIMAL(38,2)) FROM decoded WHERE sale_date = business_day AND received_at <= complete_at) AS total_at_completion,
  (SELECT CAST(sum(amount) AS DECIMAL(38,2)) FROM decoded WHERE sale_date = business_day) AS final_total
FROM judged"""

RELATED_PRODUCTS_SQL = "WITH classified AS (" + SALES_DECODE_QUARANTINE_SQL + """
), bought AS (SELECT DISTINCT product_id, customer_id FROM classified WHERE status = 'ok'
), buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id
), pairs AS (
  SELECT a.product_id, b.product_id AS related_product_id, count(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL
), scored AS (
  SELECT p.*, CAST(shared_buyers AS DOUBLE) / (x.n + y.n - shared_buyers) AS similarity
  FROM pairs p JOIN buyers x USING (product_id) JOIN buyers y ON y.product_id = related_product_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, related_product_id) AS rank FROM scored
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, related_product_id, shared_buyers, similarity FROM ranked WHERE rank <= 10"""

SALE_NUMBER_GAPS_SQL = r"""
WITH numbers AS (
  SELECT DISTINCT regexp_extract(feed_file, '^pos([0-9]+)_', 1) AS store,
         CAST(try_strptime(regexp_extract(feed_file, '^pos[0-9]+_([0-9]{8})_[0-9]+\.txt$', 1), '%Y%m%d') AS DATE) AS day,
         CAST(left(value, 5) AS INTEGER) AS n
  FROM sale_feed WHERE regexp_full_match(left(value, 5), '[0-9]{5}')
), circle AS (
  SELECT *, coalesce(lag(n) OVER (PARTITION BY store, day ORDER BY n), max(n) OVER (PARTITION BY store, day)) AS p
  FROM numbers WHERE day IS NOT NULL
), opening AS (
  SELECT store, day, n AS first_number FROM circle
  QUALIFY row_number() OVER (PARTITION BY store, day ORDER BY (n - p + 99999) % 100000 DESC, (p + 1) % 100000) = 1
), neighbours AS (
  SELECT store, day AS day_after, n, lag(day) OVER w AS day_before, lag(n) OVER w AS before
  FROM numbers JOIN opening USING (store, day)
  WINDOW w AS (PARTITION BY store ORDER BY day, (n - first_number + 100000) % 100000)
)
SELECT store, day_before, day_after, CAST((before + 1) % 100000 AS INTEGER) AS first_missing,
       CAST((n + 99999) % 100000 AS INTEGER) AS last_missing, CAST((n - before + 99999) % 100000 AS INTEGER) AS missing_count
FROM neighbours WHERE before <> n AND (before + 1) % 100000 <> n"""

REPORT_CHANGE_DELIVERY_SQL = _with(_DECODED, _REGISTER) + f"""
, moments(delivery, until) AS (VALUES (1, DATE '2024-01-01'), (2, DATE '2024-07-01'), (3, DATE '9999-12-31'))
, own_sales AS (SELECT * FROM decoded JOIN moments ON CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) < until)
, own_register AS (SELECT delivery, customer_id, name FROM reg JOIN moments ON file_date < until OR delivery = 3)
, named AS (
  SELECT s.*, coalesce(r.name, {UNIDENTIFIED_SQL}) AS name
  FROM own_sales s LEFT JOIN own_register r ON s.customer_id = r.customer_id AND s.delivery = r.delivery
), reports AS (
  SELECT delivery, 'customer_summary' AS report, customer_id, name, NULL::INTEGER AS product_id, sale_date, {_metrics()}
  FROM named GROUP BY delivery, customer_id, name, sale_date
  UNION ALL
  SELECT delivery, 'product_balance', NULL, NULL, product_id, sale_date, {_metrics()}
  FROM own_sales GROUP BY delivery, product_id, sale_date
), states AS (
  SELECT *, 1 AS is_new FROM reports
  UNION ALL SELECT * REPLACE (delivery + 1 AS delivery), 0 FROM reports WHERE delivery < 3
), compared AS (
  SELECT delivery, report, customer_id, name, product_id, sale_date, sum(is_new) AS now, count(*) - sum(is_new) AS before,
         max(total_amount) FILTER (is_new = 1) AS total_amount, max(sale_count) FILTER (is_new = 1) AS sale_count,
         max(avg_ticket) FILTER (is_new = 1) AS avg_ticket, max(total_amount) FILTER (is_new = 0) AS old_total,
         max(sale_count) FILTER (is_new = 0) AS old_count, max(avg_ticket) FILTER (is_new = 0) AS old_ticket
  FROM states GROUP BY ALL
)
SELECT delivery, CASE WHEN before = 0 THEN 'insert' WHEN now = 0 THEN 'delete' ELSE 'update' END AS change,
       report, customer_id, name, product_id, sale_date, total_amount, sale_count, avg_ticket
FROM compared
WHERE now <> before OR total_amount IS DISTINCT FROM old_total OR sale_count <> old_count OR avg_ticket IS DISTINCT FROM old_ticket"""
