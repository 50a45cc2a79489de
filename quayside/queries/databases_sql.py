"""DuckDB reference queries for `quayside.queries.databases`."""

_TABLES = ["customers", "employees", "invoice_items", "invoices", "tracks"]

_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, name AS column_name, cid + 1 AS column_no,
               type = 'VARCHAR' AS is_text
        FROM pragma_table_info('{table}')""" for table in _TABLES
)
_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, value
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))"""
    for table in _TABLES
)
_PROFILES = f"""
profiles AS (
    SELECT table_name, column_name, column_no::INT AS column_no,
           count(cells.column_name) AS n_rows,
           count(cells.column_name) - count(value) AS n_nulls,
           count(DISTINCT value) AS n_distinct,
           CASE WHEN is_text THEN count(*) FILTER (value = '') END AS n_empty,
           CASE WHEN is_text THEN max(length(value))::INT END AS max_chars,
           CASE WHEN is_text THEN sum(length(value)) END AS n_chars
    FROM ({_COLUMNS}) LEFT JOIN ({_CELLS}) cells USING (table_name, column_name)
    GROUP BY table_name, column_name, column_no, is_text
), measures AS (
    SELECT table_name, count(*)::INT AS n_columns,
           string_agg(column_name, ',' ORDER BY column_no) AS column_names,
           max(n_rows) AS n_rows, sum(n_nulls)::BIGINT AS n_nulls,
           coalesce(sum(n_chars), 0)::BIGINT AS n_chars
    FROM profiles GROUP BY table_name
)"""

ALL_CUSTOMERS = "SELECT * FROM customers"

CUSTOMER_CONTACTS = """
SELECT customer_id, first_name, last_name, phone, email, support_rep_id FROM customers
"""

INVOICES_AFTER_MARK = "SELECT * FROM invoices WHERE invoice_date > '2025-11-01'"

CONFIG_MANIFEST = f"""
WITH {_PROFILES}, listed AS (
    SELECT unnest(['albums', 'artists', 'customers', 'employees', 'genres', 'invoice_items',
                   'invoices', 'media_types', 'playlist_track', 'playlists',
                   'tracks']) AS table_name
)
SELECT table_name, if(n_rows IS NULL, 'missing', 'exported') AS status,
       CASE WHEN n_rows IS NOT NULL
            THEN 'destination/config_driven/2025-12-08__' || table_name || '.csv' END AS output,
       n_columns, n_rows, n_nulls, n_chars
FROM listed LEFT JOIN measures USING (table_name)
"""

CATALOG_MANIFEST = f"""
WITH {_PROFILES}, listed AS (
    SELECT object_name AS table_name FROM db_catalog
    WHERE object_type = 'table' AND NOT starts_with(object_name, 'sqlite_')
)
SELECT table_name, if(n_rows IS NULL, 'missing', 'exported') AS status,
       CASE WHEN n_rows IS NOT NULL
            THEN 'destination/metadata_driven/2025-12-08__' || table_name || '.csv' END AS output,
       column_names, n_rows, n_nulls, n_chars
FROM listed LEFT JOIN measures USING (table_name)
"""

SNAPSHOT_MANIFEST = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, 'destination/consistent/{table}.csv' AS output,
               max(id) AS greatest_key, count(*) AS n_rows
        FROM {table} AS renamed(id)""" for table in _TABLES
)

COLUMN_PROFILES = f"""
WITH {_PROFILES}
SELECT * EXCLUDE (n_chars) FROM profiles
WHERE table_name IN (SELECT object_name FROM db_catalog WHERE object_type = 'table')
"""

ORPHANED_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{foreign_key}' AS column_name, {foreign_key} AS missing_id,
               count(*) AS n_rows
        FROM {table}
        WHERE {foreign_key} IS NOT NULL AND {foreign_key} NOT IN (SELECT id FROM {parent_table} AS renamed(id))
        GROUP BY {foreign_key}"""
    for table, foreign_key, parent_table in [
        ("employees", "reports_to", "employees"),
        ("customers", "support_rep_id", "employees"),
        ("invoices", "customer_id", "customers"),
        ("invoice_items", "invoice_id", "invoices"),
        ("invoice_items", "track_id", "tracks"),
    ]
)

INVOICE_LINES = """
SELECT l.invoice_line_id, l.invoice_id, l.track_id,
       (l.unit_price::DECIMAL(24,2) * l.quantity)::DECIMAL(38,2) AS line_amount,
       i.invoice_date, i.customer_id, c.country AS customer_country, c.support_rep_id,
       e.last_name AS rep_last_name, t.track_name
FROM invoice_items l
LEFT JOIN invoices i ON i.invoice_id = l.invoice_id
LEFT JOIN customers c ON c.customer_id = i.customer_id
LEFT JOIN employees e ON e.employee_id = c.support_rep_id
LEFT JOIN tracks t ON t.track_id = l.track_id
"""

INVOICE_FINDINGS = """
WITH summed AS (
    SELECT invoice_id, total, count(invoice_line_id) AS n_lines,
           coalesce(sum(unit_price::DECIMAL(24,2) * quantity), 0)::DECIMAL(38,2) AS line_total
    FROM invoices LEFT JOIN invoice_items USING (invoice_id)
    GROUP BY invoice_id, total
)
SELECT *, CASE WHEN n_lines = 0 THEN 'no_lines' WHEN total IS NULL THEN 'no_total'
               WHEN total <> line_total THEN 'differs' END AS finding
FROM summed WHERE finding IS NOT NULL
"""

IDENTITY_GROUPS = r"""
WITH RECURSIVE identifiers AS (
    SELECT customer_id, lower(trim(email, E' \t\r\n')) AS value FROM customers
    WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS value FROM customers
    WHERE length(value) >= 7
), reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r
    JOIN identifiers a ON a.customer_id = r.other
    JOIN identifiers b ON b.value = a.value
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
"""

TEAM_TOTALS = """
WITH RECURSIVE teams(employee_id, member) AS (
    SELECT employee_id, employee_id FROM employees
    UNION
    SELECT t.employee_id, e.employee_id FROM teams t JOIN employees e ON e.reports_to = t.member
), places(employee_id, head_id, depth) AS (
    SELECT e.employee_id, e.employee_id, 0
    FROM employees e ANTI JOIN employees boss ON boss.employee_id = e.reports_to
    UNION ALL
    SELECT e.employee_id, p.head_id, p.depth + 1
    FROM places p JOIN employees e ON e.reports_to = p.employee_id
)
SELECT employee_id, head_id, depth, count(DISTINCT member) AS team_size,
       count(DISTINCT customer_id) AS n_customers, coalesce(sum(total), 0) AS invoiced
FROM teams
LEFT JOIN places USING (employee_id)
LEFT JOIN customers ON support_rep_id = member
LEFT JOIN invoices USING (customer_id)
GROUP BY employee_id, head_id, depth
"""
