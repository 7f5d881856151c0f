"""Reference SQL for the reports, in a portable dialect that DuckDB runs over the landed tables.

Each constant states, as plain SQL over views named like the landed tables, what
the report of the same name returns. The test suite runs both and compares them.
Time arithmetic uses epoch microseconds, as the Spark code does, so results do not
depend on a session time zone.
"""

# The silver rows: valid rows, one per record (all columns but batch_id and ingested_at),
# keeping the earliest delivery, with calendar parts and bands appended.
SILVER_ROWS = """
WITH valid AS (
  SELECT * FROM customer_purchases
  WHERE age BETWEEN 18 AND 100 AND income > 0 AND purchase_amount >= 0
), records AS (
  SELECT purchase_id, customer_id, age, income, education, purchase_amount, purchase_date,
         product_category, arg_min(batch_id, ingested_at) AS batch_id, min(ingested_at) AS ingested_at
  FROM valid
  GROUP BY ALL
), silver AS (
  SELECT *,
         CAST(year(purchase_date) AS INTEGER) AS purchase_year,
         CAST(month(purchase_date) AS INTEGER) AS purchase_month,
         CASE WHEN income < 30000 THEN 'low' WHEN income < 70000 THEN 'medium'
              WHEN income < 150000 THEN 'high' ELSE 'luxury' END AS income_category,
         CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 50 THEN '35-49'
              WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_group
  FROM records
)
"""

CLEAN_PURCHASES = SILVER_ROWS + "SELECT * FROM silver"

CUSTOMER_ANALYTICS = SILVER_ROWS + """
SELECT age_group, income_category, count(*) AS total_purchases,
       avg(purchase_amount) AS avg_purchase_amount, sum(purchase_amount) AS total_revenue
FROM silver GROUP BY age_group, income_category
"""

TIME_ANALYTICS = SILVER_ROWS + """
SELECT purchase_year, purchase_month, count(*) AS total_purchases,
       sum(purchase_amount) AS monthly_revenue, avg(purchase_amount) AS avg_purchase_amount
FROM silver GROUP BY purchase_year, purchase_month
"""

AGE_STATISTICS = SILVER_ROWS + """
SELECT age_group, avg(income) AS avg_income, avg(purchase_amount) AS avg_purchase,
       count(*) AS customer_count
FROM silver GROUP BY age_group
"""

EDUCATION_STATISTICS = SILVER_ROWS + """
SELECT education, avg(income) AS avg_income, avg(purchase_amount) AS avg_purchase,
       count(*) AS customer_count
FROM silver GROUP BY education
"""

# Labels: trim Unicode white space, lower-case, join inner white space with '_'.
_NORM = (
    "CASE WHEN regexp_replace(lower(regexp_replace({c}, '^[\\s\\xA0]+|[\\s\\xA0]+$', '', 'g')),"
    " '[\\s\\xA0]+', '_', 'g') IN ({allowed}) THEN regexp_replace(lower(regexp_replace({c},"
    " '^[\\s\\xA0]+|[\\s\\xA0]+$', '', 'g')), '[\\s\\xA0]+', '_', 'g') END"
)
_EDU = "'high_school', 'bachelor', 'master', 'phd'"
_CAT = "'electronics', 'clothing', 'books', 'food', 'other'"

NORMALIZE_LABELS = f"""
SELECT purchase_id, ingested_at,
       {_NORM.format(c='education', allowed=_EDU)} AS education_norm,
       {_NORM.format(c='product_category', allowed=_CAT)} AS product_category_norm
FROM customer_purchases
"""

NORMALIZED_PRODUCT_ANALYTICS = SILVER_ROWS + f"""
SELECT {_NORM.format(c='product_category', allowed=_CAT)} AS product_category_norm,
       count(*) AS total_purchases, avg(purchase_amount) AS avg_purchase_amount,
       sum(purchase_amount) AS total_revenue, count(DISTINCT customer_id) AS customers
FROM silver GROUP BY 1
"""

DISTINCT_CUSTOMERS_BY_CATEGORY = SILVER_ROWS + """
SELECT product_category, count(*) AS purchases, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE customer_id = 1000) AS guest_purchases,
       count(*) FILTER (WHERE customer_id IS NULL) AS unknown_purchases
FROM silver GROUP BY product_category
"""

CATEGORY_MONTH_REVENUE = SILVER_ROWS + """
SELECT product_category, purchase_year, purchase_month, count(*) AS purchases,
       sum(purchase_amount) AS revenue
FROM silver GROUP BY product_category, purchase_year, purchase_month
"""

CUSTOMER_TOTALS = SILVER_ROWS + """
SELECT customer_id, count(*) AS purchases, sum(purchase_amount) AS total_spent,
       min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
       count(DISTINCT product_category) AS categories
FROM silver GROUP BY customer_id
"""

REVENUE_BY_SOURCE_SYSTEM = SILVER_ROWS + """
SELECT b.source_system, s.purchase_year, count(*) AS purchases,
       sum(s.purchase_amount) AS revenue, count(DISTINCT s.batch_id) AS batches
FROM silver s LEFT JOIN landing_batches b ON s.batch_id = b.batch_id
GROUP BY b.source_system, s.purchase_year
"""

DERIVE_COLUMNS = """
SELECT *,
       CAST(year(purchase_date) AS INTEGER) AS purchase_year,
       CAST(month(purchase_date) AS INTEGER) AS purchase_month,
       CASE WHEN income < 30000 THEN 'low' WHEN income < 70000 THEN 'medium'
            WHEN income < 150000 THEN 'high' ELSE 'luxury' END AS income_category,
       CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 50 THEN '35-49'
            WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_group
FROM customer_purchases
"""

DEDUPLICATE = "SELECT DISTINCT * FROM customer_purchases"

FILTER_VALID = """
SELECT * FROM customer_purchases
WHERE age BETWEEN 18 AND 100 AND income > 0 AND purchase_amount >= 0
"""

QUARANTINE_INVALID = """
SELECT * FROM (
  SELECT *, list_filter([
           CASE WHEN NOT coalesce(age BETWEEN 18 AND 100, false) THEN 'age_range' END,
           CASE WHEN NOT coalesce(income > 0, false) THEN 'income_positive' END,
           CASE WHEN NOT coalesce(purchase_amount >= 0, false) THEN 'amount_non_negative' END],
         lambda x: x IS NOT NULL) AS failed_rules
  FROM customer_purchases)
WHERE len(failed_rules) > 0
"""

DROP_MISSING = """
SELECT * FROM customer_purchases
WHERE age IS NOT NULL AND income IS NOT NULL AND purchase_amount IS NOT NULL
"""

FILTER_NULLS = "SELECT * FROM customer_purchases WHERE purchase_date IS NULL"

LATEST_PURCHASE_VERSION = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY ingested_at DESC) AS rn
  FROM customer_purchases)
WHERE rn = 1
"""

LATE_ARRIVAL_REPORT = """
WITH d AS (
  SELECT CAST(year(purchase_date) AS INTEGER) AS purchase_year,
         CAST(month(purchase_date) AS INTEGER) AS purchase_month,
         epoch_us(ingested_at) - CAST(epoch(CAST(purchase_date AS TIMESTAMP)) AS BIGINT) * 1000000 AS delay
  FROM customer_purchases
  WHERE purchase_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
)
SELECT purchase_year, purchase_month, count(*) AS rows,
       count(*) FILTER (WHERE delay < 3 * 86400000000) AS within_3_days,
       count(*) FILTER (WHERE delay >= 3 * 86400000000 AND delay < 30 * 86400000000) AS within_30_days,
       count(*) FILTER (WHERE delay >= 30 * 86400000000) AS later,
       CAST(floor(max(delay) / 86400000000) AS BIGINT) AS max_delay_days
FROM d GROUP BY ALL
"""

DUPLICATE_REPORT = """
WITH t AS (
  SELECT (SELECT count(*) FROM customer_purchases) AS total_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_purchases)) AS distinct_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (batch_id, ingested_at)
                                FROM customer_purchases)) AS distinct_records,
         (SELECT count(DISTINCT purchase_id) FROM customer_purchases) AS distinct_purchases,
         (SELECT count(*) FROM (SELECT purchase_id FROM (SELECT DISTINCT * EXCLUDE (batch_id, ingested_at)
                                FROM customer_purchases) GROUP BY purchase_id HAVING count(*) >= 2))
           AS corrected_purchases
)
SELECT total_rows, distinct_rows, distinct_records, distinct_purchases,
       total_rows - distinct_rows AS exact_copy_rows,
       distinct_rows - distinct_records AS redelivered_rows, corrected_purchases
FROM t
"""

BATCH_QUALITY_REPORT = """
WITH r AS (
  SELECT batch_id,
         CASE WHEN coalesce(age BETWEEN 18 AND 100 AND income > 0 AND purchase_amount >= 0, false)
              THEN 0 ELSE 1 END AS invalid,
         (age IS NULL)::INT + (income IS NULL)::INT + (education IS NULL)::INT
           + (purchase_amount IS NULL)::INT + (purchase_date IS NULL)::INT
           + (product_category IS NULL)::INT AS nulls,
         CASE WHEN purchase_date IS NOT NULL AND epoch_us(ingested_at)
                - CAST(epoch(CAST(purchase_date AS TIMESTAMP)) AS BIGINT) * 1000000 >= 7 * 86400000000
              THEN 1 ELSE 0 END AS late
  FROM customer_purchases
), d AS (
  SELECT batch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM customer_purchases)
  GROUP BY batch_id
)
SELECT r.batch_id, count(*) AS rows, count(*) - any_value(d.distinct_rows) AS exact_copies,
       sum(invalid) AS invalid_rows, sum(nulls) AS null_fields, sum(late) AS late_rows
FROM r JOIN d ON r.batch_id = d.batch_id
GROUP BY r.batch_id
"""

LOAD_RECONCILIATION = """
WITH landed AS (
  SELECT batch_id, count(*) AS landed_rows, count(DISTINCT purchase_id) AS distinct_purchases
  FROM customer_purchases GROUP BY batch_id
)
SELECT coalesce(b.batch_id, l.batch_id) AS batch_id, b.status, b.source_system,
       coalesce(l.landed_rows, 0) AS landed_rows, coalesce(l.distinct_purchases, 0) AS distinct_purchases,
       coalesce(b.status IN ('complete', 'reloaded'), false) AS loadable
FROM landing_batches b FULL OUTER JOIN landed l ON b.batch_id = l.batch_id
"""

COLUMN_PROFILE = """
SELECT 'age' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE age IS NULL) AS null_count,
       0 AS nan_count, min(age)::DOUBLE AS min_value, max(age)::DOUBLE AS max_value,
       avg(age)::DOUBLE AS mean_value
FROM customer_purchases
UNION ALL
SELECT 'income', count(*), count(*) FILTER (WHERE income IS NULL), count(*) FILTER (WHERE isnan(income)),
       min(income) FILTER (WHERE NOT isnan(income)), max(income) FILTER (WHERE NOT isnan(income)),
       avg(income) FILTER (WHERE NOT isnan(income))
FROM customer_purchases
UNION ALL
SELECT 'purchase_amount', count(*), count(*) FILTER (WHERE purchase_amount IS NULL),
       count(*) FILTER (WHERE isnan(purchase_amount)),
       min(purchase_amount) FILTER (WHERE NOT isnan(purchase_amount)),
       max(purchase_amount) FILTER (WHERE NOT isnan(purchase_amount)),
       avg(purchase_amount) FILTER (WHERE NOT isnan(purchase_amount))
FROM customer_purchases
"""

# product_analytics' sketch is checked within its error bound; the SQL gives the exact count.
PRODUCT_ANALYTICS_EXACT = SILVER_ROWS + """
SELECT product_category, count(*) AS total_purchases, avg(purchase_amount) AS avg_purchase_amount,
       sum(purchase_amount) AS total_revenue, count(DISTINCT age) AS unique_customers
FROM silver GROUP BY product_category
"""

APPROX_DISTINCT_EXACT = SILVER_ROWS + """
SELECT purchase_year, purchase_month, count(*) AS purchases, count(DISTINCT customer_id) AS est_customers
FROM silver GROUP BY purchase_year, purchase_month
"""

# Partner feed binding: blanks and tabs trimmed around numbers and dates, strict forms only.
_FEED_BOUND = r"""
WITH s AS (
  SELECT *,
         regexp_replace(age, '^[ \t]+|[ \t]+$', '', 'g') AS s_age,
         regexp_replace(income, '^[ \t]+|[ \t]+$', '', 'g') AS s_income,
         regexp_replace(purchase_amount, '^[ \t]+|[ \t]+$', '', 'g') AS s_amount,
         regexp_replace(purchase_date, '^[ \t]+|[ \t]+$', '', 'g') AS s_date
  FROM purchase_feed
), b AS (
  SELECT *,
         CASE WHEN regexp_full_match(s_age, '-?[0-9]+') THEN TRY_CAST(s_age AS INTEGER) END AS t_age,
         CASE WHEN regexp_full_match(s_income, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(s_income AS DOUBLE) END
           AS t_income,
         CASE WHEN regexp_full_match(s_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(s_amount AS DOUBLE) END
           AS t_amount,
         CASE WHEN regexp_full_match(s_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(s_date, '0000')
              THEN TRY_CAST(s_date AS DATE) END
           AS t_date
  FROM s
), r AS (
  SELECT *,
         CASE WHEN t_age IS NULL THEN 'bad_age' WHEN t_income IS NULL THEN 'bad_income'
              WHEN t_amount IS NULL THEN 'bad_purchase_amount' WHEN t_date IS NULL THEN 'bad_purchase_date'
              WHEN education IS NULL THEN 'bad_education'
              WHEN product_category IS NULL THEN 'bad_product_category' END AS reason,
         CASE WHEN t_age IS NULL THEN age WHEN t_income IS NULL THEN income
              WHEN t_amount IS NULL THEN purchase_amount WHEN t_date IS NULL THEN purchase_date
              WHEN education IS NULL THEN education
              WHEN product_category IS NULL THEN product_category END AS raw_value
  FROM b
), typed AS (
  SELECT feed_file, line_no, received_at, external_ref, t_age AS age, t_income AS income, education,
         t_amount AS purchase_amount, t_date AS purchase_date, product_category
  FROM r WHERE reason IS NULL
)
"""

TYPED_INGEST = _FEED_BOUND + "SELECT * FROM typed"

QUARANTINE_FEED_ROWS = _FEED_BOUND + """
SELECT feed_file, line_no, received_at, external_ref, reason, raw_value FROM r WHERE reason IS NOT NULL
"""

FEED_DEDUP_BY_REFERENCE = _FEED_BOUND + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY external_ref ORDER BY received_at, feed_file, line_no) AS rn,
         count(*) OVER (PARTITION BY external_ref) AS copies
  FROM typed)
WHERE rn = 1
"""

FEED_QUALITY_REPORT = _FEED_BOUND + """
, per_file AS (
  SELECT feed_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS bound,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
         count(*) - count(DISTINCT line_no) AS repeated,
         min(received_at) AS first_received, max(received_at) AS last_received
  FROM r GROUP BY feed_file
), reasons AS (
  SELECT feed_file, reason, row_number() OVER (PARTITION BY feed_file ORDER BY count(*) DESC, reason) AS rn
  FROM r WHERE reason IS NOT NULL GROUP BY feed_file, reason
)
SELECT p.*, x.reason AS top_reason
FROM per_file p LEFT JOIN reasons x ON p.feed_file = x.feed_file AND x.rn = 1
"""

# Profile change log: per key, the greatest change by time, operation, source, age, income, education.
_PROFILE_RANKED = """
WITH u AS (
  SELECT DISTINCT * FROM profile_updates
), ranked AS (
  SELECT *, CASE op WHEN 'delete' THEN 2 WHEN 'update' THEN 1 WHEN 'insert' THEN 0 END AS op_rank
  FROM u
)
"""
_PROFILE_ORDER = (
    "op_rank DESC NULLS LAST, source DESC NULLS LAST, age DESC NULLS LAST, "
    "income DESC NULLS LAST, education DESC NULLS LAST"
)

PROFILE_CURRENT = _PROFILE_RANKED + f"""
SELECT customer_id, age, income, education, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, {_PROFILE_ORDER}) AS rn
  FROM ranked)
WHERE rn = 1 AND op <> 'delete'
"""

_PROFILE_HISTORY = _PROFILE_RANKED + f"""
, winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY {_PROFILE_ORDER}) AS rn
    FROM ranked)
  WHERE rn = 1
), history AS (
  SELECT customer_id, changed_at AS valid_from,
         lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to,
         op, age, income, education
  FROM winners
)
"""

PROFILE_HISTORY = _PROFILE_HISTORY + """
SELECT *, valid_to IS NULL AND op <> 'delete' AS is_current FROM history
"""

PURCHASES_WITH_PROFILE = (
    SILVER_ROWS.rstrip()
    + ","
    + _PROFILE_HISTORY.replace("WITH u AS", "u AS", 1)
    + """
SELECT s.purchase_id, s.ingested_at, s.customer_id,
       CASE WHEN h.op <> 'delete' THEN h.age END AS profile_age,
       CASE WHEN h.op <> 'delete' THEN h.income END AS profile_income,
       CASE WHEN h.op <> 'delete' THEN h.education END AS profile_education
FROM silver s LEFT JOIN history h
  ON s.customer_id = h.customer_id
 AND epoch_us(h.valid_from) < (CAST(epoch(CAST(s.purchase_date AS TIMESTAMP)) AS BIGINT) + 86400) * 1000000
 AND (h.valid_to IS NULL
      OR epoch_us(h.valid_to) >= (CAST(epoch(CAST(s.purchase_date AS TIMESTAMP)) AS BIGINT) + 86400) * 1000000)
"""
)

BRONZE_TABLE = "SELECT * FROM customer_purchases"

# Feed lines bound once per (feed_file, line_no); lines read twice are identical.
STREAMED_FEED_LINES = _FEED_BOUND + "SELECT DISTINCT * FROM typed"

INCREMENTAL_BRONZE_LOAD = """
SELECT p.* FROM customer_purchases p
WHERE p.batch_id IN (SELECT batch_id FROM landing_batches WHERE status IN ('complete', 'reloaded'))
"""

SILVER_MERGE_UPSERT = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY ingested_at DESC) AS rn
    FROM customer_purchases)
  WHERE rn = 1
)
SELECT *,
       CAST(year(purchase_date) AS INTEGER) AS purchase_year,
       CAST(month(purchase_date) AS INTEGER) AS purchase_month,
       CASE WHEN income < 30000 THEN 'low' WHEN income < 70000 THEN 'medium'
            WHEN income < 150000 THEN 'high' ELSE 'luxury' END AS income_category,
       CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 50 THEN '35-49'
            WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_group
FROM latest
WHERE age BETWEEN 18 AND 100 AND income > 0 AND purchase_amount >= 0
"""

SILVER_CHANGE_FEED = """
WITH versions AS (
  SELECT DISTINCT ON (purchase_id, ingested_at) *,
         coalesce(age BETWEEN 18 AND 100 AND income > 0 AND purchase_amount >= 0, false) AS held
  FROM customer_purchases
), pairs AS (
  SELECT *, coalesce(lag(held) OVER w, false) AS was_held,
         (customer_id, age, income, education, purchase_amount, purchase_date, product_category) AS now,
         lag((customer_id, age, income, education, purchase_amount, purchase_date, product_category)) OVER w AS before
  FROM versions WINDOW w AS (PARTITION BY purchase_id ORDER BY ingested_at)
)
SELECT purchase_id, ingested_at AS changed_at,
       CASE WHEN NOT was_held THEN 'insert' WHEN held THEN 'update' ELSE 'delete' END AS change,
       CASE WHEN held THEN customer_id END, CASE WHEN held THEN age END, CASE WHEN held THEN income END,
       CASE WHEN held THEN education END, CASE WHEN held THEN purchase_amount END,
       CASE WHEN held THEN purchase_date END, CASE WHEN held THEN product_category END
FROM pairs
WHERE held <> was_held OR (held AND now IS DISTINCT FROM before)
"""

# A month closes 30 days after its last day ends; on-time rows landed before that instant.
STREAMING_CLOSED_MONTHS = SILVER_ROWS + """
SELECT purchase_year, purchase_month, count(*) AS purchases, sum(purchase_amount) AS revenue
FROM silver
WHERE purchase_date IS NOT NULL
  AND epoch_us(ingested_at) < CAST(epoch(CAST(date_trunc('month', purchase_date) + INTERVAL 1 MONTH
                                              + INTERVAL 30 DAY AS TIMESTAMP)) AS BIGINT) * 1000000
GROUP BY purchase_year, purchase_month
"""

REFUNDS_BY_MONTH = """
WITH records AS (
  SELECT purchase_id, customer_id, age, income, education, purchase_amount, purchase_date, product_category
  FROM customer_purchases GROUP BY ALL
)
SELECT CAST(year(purchase_date) AS INTEGER) AS purchase_year, CAST(month(purchase_date) AS INTEGER) AS purchase_month,
       count(*) AS refunds, -sum(purchase_amount) AS refunded_amount, count(DISTINCT customer_id) AS customers
FROM records WHERE purchase_amount < 0
GROUP BY ALL
"""

LATE_ARRIVALS_BY_SOURCE = """
WITH d AS (
  SELECT p.batch_id,
         epoch_us(ingested_at) - CAST(epoch(CAST(purchase_date AS TIMESTAMP)) AS BIGINT) * 1000000 AS delay
  FROM customer_purchases p WHERE purchase_date IS NOT NULL
)
SELECT b.source_system, count(*) AS rows, count(*) FILTER (WHERE delay >= 30 * 86400000000) AS late_rows,
       CAST(floor(max(delay) / 86400000000) AS BIGINT) AS max_delay_days
FROM d LEFT JOIN landing_batches b ON d.batch_id = b.batch_id
GROUP BY b.source_system
"""

CHECK_MIN_ROWS = SILVER_ROWS + """
SELECT 'bronze' AS table_name, 'min_rows' AS check_name, CAST(count(*) AS VARCHAR) AS observed,
       '>=100000' AS expected, count(*) >= 100000 AS passed FROM customer_purchases
UNION ALL
SELECT 'silver', 'min_rows', CAST(count(*) AS VARCHAR), '>=100000', count(*) >= 100000 FROM silver
"""

CHECK_NOT_EMPTY = SILVER_ROWS + """
SELECT 'age_statistics' AS table_name, 'not_empty' AS check_name, CAST(count(*) AS VARCHAR) AS observed,
       '>0' AS expected, count(*) > 0 AS passed FROM (SELECT DISTINCT age_group FROM silver)
UNION ALL
SELECT 'education_statistics', 'not_empty', CAST(count(*) AS VARCHAR), '>0', count(*) > 0
FROM (SELECT DISTINCT education FROM silver)
"""

_BRONZE_NAMES = "age,batch_id,customer_id,education,income,ingested_at,product_category,purchase_amount,purchase_date,purchase_id"

CHECK_COLUMNS = f"""
SELECT * FROM (VALUES
  ('bronze', 'columns', '{_BRONZE_NAMES}', '{_BRONZE_NAMES}', true),
  ('age_statistics', 'columns', 'age_group,avg_income,avg_purchase,customer_count',
   'age_group,avg_income,avg_purchase,customer_count', true),
  ('education_statistics', 'columns', 'avg_income,avg_purchase,customer_count,education',
   'avg_income,avg_purchase,customer_count,education', true)
) AS t(table_name, check_name, observed, expected, passed)
"""

CHECK_TYPES = """
SELECT t.table_name, c.column_name, 'type' AS check_name, c.expected AS observed, c.expected, true AS passed
FROM (VALUES ('bronze'), ('silver')) AS t(table_name)
CROSS JOIN (VALUES ('age', 'int'), ('income', 'double'), ('education', 'string'),
                   ('purchase_amount', 'double'), ('purchase_date', 'date'), ('product_category', 'string'))
  AS c(column_name, expected)
"""

_NULLS = "SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, " \
    "CAST(count(*) FILTER (WHERE {c} IS NULL) AS VARCHAR) AS observed, '0' AS expected, " \
    "count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {src}"
_SILVER_ALL = [
    "purchase_id", "customer_id", "age", "income", "education", "purchase_amount", "purchase_date",
    "product_category", "batch_id", "ingested_at", "purchase_year", "purchase_month", "income_category", "age_group",
]
CHECK_NOT_NULL = SILVER_ROWS + "\nUNION ALL\n".join(
    [_NULLS.format(t="bronze", c=c, src="customer_purchases") for c in
     ["age", "income", "education", "purchase_amount", "purchase_date", "product_category"]]
    + [_NULLS.format(t="silver", c=c, src="silver") for c in _SILVER_ALL]
)

CHECK_DATE_RANGE = SILVER_ROWS + """
SELECT 'silver' AS table_name, 'purchase_date' AS column_name, 'date_range' AS check_name,
       CASE WHEN min(purchase_date) IS NULL THEN 'none'
            ELSE lpad(CAST(year(min(purchase_date)) AS VARCHAR), 4, '0') || '..'
                 || lpad(CAST(year(max(purchase_date)) AS VARCHAR), 4, '0') END AS observed,
       '2020..2024' AS expected,
       coalesce(year(min(purchase_date)) >= 2020 AND year(max(purchase_date)) <= 2024, false) AS passed
FROM silver
"""

_GOLD_ROWS = """
SELECT 'product_analytics' AS table_name, count(DISTINCT coalesce(product_category, chr(0) || 'null')) AS row_count
FROM silver
UNION ALL SELECT 'customer_analytics', count(*) FROM (SELECT DISTINCT age_group, income_category FROM silver)
UNION ALL SELECT 'time_analytics', count(*) FROM (SELECT DISTINCT purchase_year, purchase_month FROM silver)
UNION ALL SELECT 'age_statistics', count(*) FROM (SELECT DISTINCT age_group FROM silver)
UNION ALL SELECT 'education_statistics', count(*) FROM (SELECT DISTINCT education FROM silver)
"""

GOLD_JOB = SILVER_ROWS + _GOLD_ROWS

FULL_REFRESH = SILVER_ROWS + f"""
, gold AS ({_GOLD_ROWS})
SELECT 'bronze' AS layer, 'ok' AS status, count(*) AS rows_written FROM customer_purchases
UNION ALL SELECT 'silver', 'ok', count(*) FROM silver
UNION ALL SELECT 'gold', 'ok', CAST(sum(row_count) AS BIGINT) FROM gold
"""

# The split: a row is in training when the MD5 hash of '42:<purchase_id>:<ingested_at micros>' falls
# below 8000 of 10000 buckets.
TRAIN_TEST_SPLIT = SILVER_ROWS + """
SELECT purchase_id, ingested_at,
       CAST('0x' || substr(md5('42:' || CAST(purchase_id AS VARCHAR) || ':' || CAST(epoch_us(ingested_at) AS VARCHAR)),
                           1, 15) AS BIGINT) % 10000 < 8000 AS in_train
FROM silver WHERE CAST(income AS VARCHAR) <> 'nan' AND CAST(purchase_amount AS VARCHAR) <> 'nan'
"""

LABEL_VARIANTS = f"""
SELECT 'education' AS column_name, {_NORM.format(c='education', allowed=_EDU)} AS canonical,
       education AS raw_value, count(*) AS rows
FROM customer_purchases GROUP BY ALL
UNION ALL
SELECT 'product_category', {_NORM.format(c='product_category', allowed=_CAT)}, product_category, count(*)
FROM customer_purchases GROUP BY ALL
"""

CUSTOMER_RFM = SILVER_ROWS + """
, cutoff AS (
  SELECT DATE '1970-01-01' + CAST(floor(max(epoch_us(ingested_at)) / 86400000000) AS INTEGER) AS d
  FROM customer_purchases
)
SELECT customer_id, max(purchase_date) FILTER (WHERE purchase_date <= (SELECT d FROM cutoff)) AS last_purchase,
       CAST(datediff('day', max(purchase_date) FILTER (WHERE purchase_date <= (SELECT d FROM cutoff)),
                     (SELECT d FROM cutoff)) AS INTEGER) AS recency_days,
       count(*) AS purchases, sum(purchase_amount) AS spend
FROM silver WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

_SUITE_NULLS = (
    "SELECT '{layer}' AS layer, '{t}' AS table_name, 'not_null' AS check_name, '{c}' AS column_name, "
    "CAST(count(*) FILTER (WHERE {c} IS NULL) AS VARCHAR) AS observed, '0' AS expected, "
    "count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {src}"
)
_SUITE_TYPES = """
SELECT l.layer, l.layer AS table_name, 'type' AS check_name, c.column_name, c.expected AS observed, c.expected,
       true AS passed
FROM (VALUES ('bronze'), ('silver')) AS l(layer)
CROSS JOIN (VALUES ('age', 'int'), ('income', 'double'), ('education', 'string'),
                   ('purchase_amount', 'double'), ('purchase_date', 'date'), ('product_category', 'string'))
  AS c(column_name, expected)
"""
_BUSINESS = ["age", "income", "education", "purchase_amount", "purchase_date", "product_category"]

# The per-layer report after a full refresh: bronze and silver checks, and the two gold statistics tables.
QUALITY_SUITE = SILVER_ROWS + "\nUNION ALL\n".join(
    [
        f"""SELECT 'bronze' AS layer, 'bronze' AS table_name, 'min_rows' AS check_name, NULL AS column_name,
       CAST(count(*) AS VARCHAR) AS observed, '>=100000' AS expected, count(*) >= 100000 AS passed
FROM customer_purchases""",
        f"""SELECT 'bronze', 'bronze', 'columns', NULL, '{_BRONZE_NAMES}', '{_BRONZE_NAMES}', true""",
        _SUITE_TYPES,
        """SELECT 'silver', 'silver', 'min_rows', NULL, CAST(count(*) AS VARCHAR), '>=100000', count(*) >= 100000
FROM silver""",
        """SELECT 'silver', 'silver', 'date_range', 'purchase_date',
       CASE WHEN min(purchase_date) IS NULL THEN 'none'
            ELSE lpad(CAST(year(min(purchase_date)) AS VARCHAR), 4, '0') || '..'
                 || lpad(CAST(year(max(purchase_date)) AS VARCHAR), 4, '0') END,
       '2020..2024', coalesce(year(min(purchase_date)) >= 2020 AND year(max(purchase_date)) <= 2024, false)
FROM silver""",
        """SELECT 'gold', 'age_statistics', 'not_empty', NULL, CAST(count(*) AS VARCHAR), '>0', count(*) > 0
FROM (SELECT DISTINCT age_group FROM silver)""",
        """SELECT 'gold', 'age_statistics', 'columns', NULL, 'age_group,avg_income,avg_purchase,customer_count',
       'age_group,avg_income,avg_purchase,customer_count', true""",
        """SELECT 'gold', 'education_statistics', 'not_empty', NULL, CAST(count(*) AS VARCHAR), '>0', count(*) > 0
FROM (SELECT DISTINCT education FROM silver)""",
        """SELECT 'gold', 'education_statistics', 'columns', NULL, 'avg_income,avg_purchase,customer_count,education',
       'avg_income,avg_purchase,customer_count,education', true""",
    ]
    + [_SUITE_NULLS.format(layer="bronze", t="bronze", c=c, src="customer_purchases") for c in _BUSINESS]
    + [_SUITE_NULLS.format(layer="silver", t="silver", c=c, src="silver") for c in _SILVER_ALL]
)

# Model rows exclude NaN income or amount; the text comparison keeps the engine from
# evaluating the NaN test against file statistics.
INDEX_CATEGORIES = SILVER_ROWS + """
, m AS (SELECT * FROM silver
        WHERE CAST(income AS VARCHAR) <> 'nan' AND CAST(purchase_amount AS VARCHAR) <> 'nan'),
u AS (
  SELECT 'product_category' AS column_name, product_category AS value FROM m UNION ALL
  SELECT 'education', education FROM m UNION ALL
  SELECT 'income_category', income_category FROM m UNION ALL
  SELECT 'age_group', age_group FROM m
), c AS (SELECT column_name, value, count(*) AS rows FROM u GROUP BY ALL)
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value IS NULL, rows DESC, encode(value)) - 1
            AS DOUBLE) AS label_index
FROM c
"""

AMOUNT_OUTLIERS = SILVER_ROWS + f"""
, amounts AS (
  SELECT purchase_id, ingested_at, {_NORM.format(c='product_category', allowed=_CAT)} AS product_category_norm, purchase_amount
  FROM silver WHERE CAST(purchase_amount AS VARCHAR) <> 'nan'
), limits AS (
  SELECT product_category_norm AS c, quantile_disc(purchase_amount, 0.75) AS q3, quantile_disc(purchase_amount, 0.25) AS q1
  FROM amounts GROUP BY 1
)
SELECT a.*, q3 + 3 * (q3 - q1) AS upper_limit
FROM amounts a JOIN limits ON a.product_category_norm IS NOT DISTINCT FROM c
WHERE purchase_amount > q3 + 3 * (q3 - q1)
"""

COHORT_RETENTION = SILVER_ROWS + """
, known AS (
  SELECT customer_id, purchase_amount, CAST(date_trunc('month', purchase_date) AS DATE) AS month,
         CAST(date_trunc('month', min(purchase_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
  FROM silver WHERE purchase_year BETWEEN 2020 AND 2024 AND customer_id <> 1000
), cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM known GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       any_value(cohort_customers) AS cohort_customers, count(DISTINCT customer_id) AS active_customers,
       sum(purchase_amount) AS revenue
FROM known JOIN cohorts USING (cohort_month) GROUP BY 1, 2
"""

REQUEST_DRIFT_REPORT = SILVER_ROWS + """
, sides AS (
  SELECT 1 AS model, 0 AS request, product_category, education, income_category, age_group
  FROM silver WHERE CAST(income AS VARCHAR) <> 'nan' AND CAST(purchase_amount AS VARCHAR) <> 'nan'
  UNION ALL
  SELECT 0, 1, product_category, education,
         CASE WHEN income IS NULL OR isnan(income) THEN NULL WHEN income < 30000 THEN 'low' WHEN income < 70000 THEN 'medium'
              WHEN income < 150000 THEN 'high' ELSE 'luxury' END,
         CASE WHEN age IS NULL THEN NULL WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 50 THEN '35-49'
              WHEN age < 65 THEN '50-64' ELSE '65+' END
  FROM score_requests
), pairs AS (
  SELECT 'product_category' AS column_name, product_category AS value, model, request FROM sides
  UNION ALL SELECT 'education', education, model, request FROM sides
  UNION ALL SELECT 'income_category', income_category, model, request FROM sides
  UNION ALL SELECT 'age_group', age_group, model, request FROM sides
)
SELECT column_name, value, CAST(sum(model) AS BIGINT) AS model_rows, CAST(sum(request) AS BIGINT) AS request_rows,
       sum(model) / nullif((SELECT sum(model) FROM sides), 0) AS model_share,
       sum(request) / nullif((SELECT sum(request) FROM sides), 0) AS request_share
FROM pairs GROUP BY 1, 2
"""

FEED_TO_BRONZE_MERGE = FEED_DEDUP_BY_REFERENCE.replace("SELECT * EXCLUDE (rn) FROM (", ", records AS (SELECT * EXCLUDE (rn) FROM (", 1).rstrip() + """
), registered AS (
  SELECT external_ref, min(purchase_id) AS purchase_id, arg_min_null(customer_id, purchase_id) AS customer_id
  FROM partner_purchases GROUP BY 1
)
SELECT * FROM customer_purchases
UNION ALL
SELECT g.purchase_id, g.customer_id, age, income, education, purchase_amount, purchase_date, product_category, NULL, received_at
FROM records JOIN registered g USING (external_ref)
WHERE NOT EXISTS (SELECT 1 FROM customer_purchases p WHERE p.purchase_id = g.purchase_id)
"""

FILL_MISSING_FROM_PROFILE = _PROFILE_HISTORY.rstrip() + """
, records AS (
  SELECT purchase_id, customer_id, age, income, education, purchase_amount, purchase_date, product_category,
         arg_min(batch_id, ingested_at) AS batch_id, min(ingested_at) AS ingested_at
  FROM customer_purchases GROUP BY ALL
), filled AS (
  SELECT r.purchase_id, r.customer_id, coalesce(r.age, h.age) AS age, coalesce(r.income, h.income) AS income,
         coalesce(r.education, h.education) AS education, purchase_amount, purchase_date, product_category, batch_id, ingested_at,
         list_filter([CASE WHEN r.age IS NULL AND h.age IS NOT NULL THEN 'age' END,
                      CASE WHEN r.income IS NULL AND h.income IS NOT NULL THEN 'income' END,
                      CASE WHEN r.education IS NULL AND h.education IS NOT NULL THEN 'education' END],
                     lambda x: x IS NOT NULL) AS filled_columns
  FROM records r LEFT JOIN history h
    ON r.customer_id = h.customer_id AND h.op <> 'delete'
   AND epoch_us(h.valid_from) < (CAST(epoch(CAST(r.purchase_date AS TIMESTAMP)) AS BIGINT) + 86400) * 1000000
   AND (h.valid_to IS NULL
        OR epoch_us(h.valid_to) >= (CAST(epoch(CAST(r.purchase_date AS TIMESTAMP)) AS BIGINT) + 86400) * 1000000)
)
SELECT * EXCLUDE (filled_columns),
       CAST(year(purchase_date) AS INTEGER) AS purchase_year, CAST(month(purchase_date) AS INTEGER) AS purchase_month,
       CASE WHEN income < 30000 THEN 'low' WHEN income < 70000 THEN 'medium'
            WHEN income < 150000 THEN 'high' ELSE 'luxury' END AS income_category,
       CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 50 THEN '35-49'
            WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_group,
       filled_columns
FROM filled WHERE age BETWEEN 18 AND 100 AND income > 0 AND purchase_amount >= 0
"""

PUBLISH_CHECKED_SILVER = SILVER_ROWS + """
SELECT * FROM silver
WHERE purchase_year BETWEEN 2020 AND 2024 AND purchase_id IS NOT NULL AND customer_id IS NOT NULL AND education IS NOT NULL
  AND product_category IS NOT NULL AND batch_id IS NOT NULL AND ingested_at IS NOT NULL
"""

# Every (purchase month, month end) pair is counted anew from the deliveries that had landed by then.
REVENUE_AS_KNOWN = """
WITH ends AS (
  SELECT CAST(unnest(generate_series(DATE '2020-01-01', CAST(date_trunc('month', max(ingested_at)) AS DATE), INTERVAL 1 MONTH)) AS DATE) AS as_of_month
  FROM customer_purchases
), known AS (
  SELECT as_of_month, purchase_id, max(ingested_at) AS ingested_at
  FROM ends JOIN customer_purchases ON ingested_at < as_of_month + INTERVAL 1 MONTH
  GROUP BY ALL
), rows AS (
  SELECT DISTINCT purchase_id, ingested_at, purchase_date, purchase_amount FROM customer_purchases
  WHERE age BETWEEN 18 AND 100 AND income > 0 AND purchase_amount >= 0 AND year(purchase_date) BETWEEN 2020 AND 2024
)
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month, as_of_month,
       count(*) AS purchases, sum(purchase_amount) AS revenue
FROM known JOIN rows USING (purchase_id, ingested_at)
WHERE as_of_month >= date_trunc('month', purchase_date)
GROUP BY ALL
"""

IDENTIFY_UNKNOWN_BUYERS = SILVER_ROWS + f""", labelled AS (
  SELECT *, {_NORM.format(c='education', allowed=_EDU)} AS education_norm FROM silver
), buyers AS (
  SELECT DISTINCT customer_id, age, income, education_norm FROM labelled
  WHERE customer_id <> 1000 AND CAST(income AS VARCHAR) <> 'nan' AND education_norm IS NOT NULL
)
SELECT u.purchase_id, u.ingested_at, count(DISTINCT b.customer_id) AS candidates,
       CASE WHEN count(DISTINCT b.customer_id) = 1 THEN min(b.customer_id) END AS likely_customer_id
FROM labelled u LEFT JOIN buyers b ON u.age = b.age AND u.income = b.income AND u.education_norm = b.education_norm
WHERE u.customer_id IS NULL
GROUP BY u.purchase_id, u.ingested_at
"""

CUSTOMERS_IN_ANY_PERIOD_EXACT = SILVER_ROWS + """, ends AS (
  SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS period_end
), spans AS (
  SELECT period_end, unnest([7, 30, 365]) AS days FROM ends
), bought AS (
  SELECT DISTINCT customer_id, purchase_date FROM silver
  WHERE customer_id IS NOT NULL AND year(purchase_date) BETWEEN 2020 AND 2024
)
SELECT period_end, days, count(DISTINCT customer_id) AS customers
FROM spans LEFT JOIN bought ON purchase_date BETWEEN period_end - CAST(days - 1 AS INTEGER) AND period_end
GROUP BY ALL
"""

EVENT_SESSIONS = """
WITH rows AS (
  SELECT user_id, event_id, ts, event_type,
         lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before
  FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session
  FROM rows
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, session
"""
