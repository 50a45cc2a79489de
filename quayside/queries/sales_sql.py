"""DuckDB reference SQL for the queries in `quayside.queries.sales` that have exact results."""

_AMOUNT = "coalesce(unit_price::DECIMAL(24,2) * quantity, 0)"

_CURRENT = """
SELECT * FROM coffee_sales
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1
    AND voided IS NOT TRUE
"""

# Three incremental loads on sold_at. {beyond} is the high-water mark comparison operator.
_LOADS = """
WITH load_1 AS (
    SELECT *, 1 AS load_no FROM coffee_sales WHERE recorded_at < '2025-10-01'
), load_2 AS (
    FROM load_1 UNION ALL
    SELECT *, 2 FROM coffee_sales
    WHERE recorded_at < '2025-11-01' AND (NOT EXISTS (FROM load_1)
        OR sold_at {beyond} (SELECT coalesce(max(sold_at), '-infinity') FROM load_1))
), load_3 AS (
    FROM load_2 UNION ALL
    SELECT *, 3 FROM coffee_sales
    WHERE NOT EXISTS (FROM load_2)
        OR sold_at {beyond} (SELECT coalesce(max(sold_at), '-infinity') FROM load_2)
)
"""

ALL_SALES = "SELECT * FROM coffee_sales"

CURRENT_SALES = _CURRENT

APPENDED_SALES = _LOADS.format(beyond=">") + "SELECT * FROM load_3"

KEYED_SALES = (
    _LOADS.format(beyond=">=")
    + "SELECT * EXCLUDE (load_no), min(load_no) AS load_no FROM load_3 GROUP BY ALL"
)

RELOADED_DATES = """
SELECT sold_at::DATE AS sale_date,
       CASE WHEN sale_date >= '2025-10-29' THEN 3 WHEN sale_date >= '2025-09-28' THEN 2
            ELSE 1 END AS load_no,
       count(*) AS n_rows, max(recorded_at) AS last_recorded_at
FROM coffee_sales
WHERE sold_at >= '2025-10-29'
   OR sold_at >= '2025-09-28' AND recorded_at < '2025-11-01'
   OR sold_at IS NOT NULL AND recorded_at < '2025-10-01'
GROUP BY sale_date
"""

ROW_OUTCOMES = """
SELECT sale_id, recorded_at,
       CASE WHEN sold_at IS NULL THEN 'no_time'
            WHEN sold_at > recorded_at THEN 'future_time'
            WHEN store_id IS NULL THEN 'no_store'
            WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
            WHEN unit_price IS NULL OR unit_price < 0 THEN 'bad_price'
            ELSE 'loaded' END AS outcome
FROM coffee_sales
"""

DAILY_TOTALS = f"""
SELECT store_id, sold_at::DATE AS sale_date, count(*) AS n_sales, sum({_AMOUNT}) AS revenue
FROM ({_CURRENT}) WHERE sold_at IS NOT NULL GROUP BY ALL
"""

MISSING_ROWS = f"""
WITH flagged AS (
    SELECT *, recorded_at < '2025-11-01' OR coalesce(sold_at > (
        SELECT max(sold_at) FROM coffee_sales WHERE recorded_at < '2025-11-01'), false) AS is_stored
    FROM coffee_sales
)
SELECT store_id, sold_at::DATE AS sale_date, count(*) AS n_source,
       count(*) FILTER (is_stored) AS n_stored,
       sum({_AMOUNT}) FILTER (NOT is_stored) AS amount_missing
FROM flagged GROUP BY ALL HAVING n_source <> n_stored
"""

HIGH_WATER_MARKS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{cursor}' AS cursor_column, max({cursor}) AS mark,
               count(*) AS n_rows,
               count(*) FILTER ({cursor} = (SELECT max({cursor}) FROM {table})) AS n_at_mark,
               count(*) - count({cursor}) AS n_null
        FROM {table}"""
    for table, cursor in [
        ("coffee_sales", "sold_at"),
        ("coffee_sales", "recorded_at"),
        ("invoices", "invoice_date"),
    ]
)

CURSOR_AUDIT = """
WITH marks AS (
    SELECT arrival_date,
           (SELECT max(sold_at) FROM coffee_sales WHERE recorded_at < arrival_date) AS mark
    FROM (SELECT DISTINCT recorded_at::DATE AS arrival_date FROM coffee_sales)
)
SELECT arrival_date, mark, count(*) - count(sold_at) AS n_null,
       count(*) FILTER (sold_at > coalesce(mark, '-infinity')) AS n_newer,
       count(*) FILTER (sold_at = mark) AS n_tied, count(*) FILTER (sold_at < mark) AS n_older
FROM coffee_sales JOIN marks ON recorded_at::DATE = arrival_date GROUP BY ALL
"""
