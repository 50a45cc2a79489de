"""DuckDB reference SQL for `quayside.queries.streams`, evaluated over the full input."""

from quayside.queries.documents_sql import WITH_STUDENTS
from quayside.queries.feeds_sql import WITH_FEEDS
from quayside.queries.objects_sql import CURRENT_OBJECTS

DISTINCT_SALES = "SELECT DISTINCT * FROM coffee_sales"

ARRIVAL_COUNTS = """
SELECT store_id, recorded_at::DATE AS arrival_date, count(*) AS n_rows,
       count(*) FILTER (micros > 3600000000) AS n_late, max(micros) AS max_lag_micros
FROM (SELECT *, epoch_us(recorded_at) - epoch_us(sold_at) AS micros FROM coffee_sales)
GROUP BY ALL
"""

FILE_COUNTS = f"""
{WITH_STUDENTS}
SELECT files.shape, files.arrived_at::DATE AS arrival_date, count(DISTINCT file_id) AS n_files,
       count(*) FILTER (document IS NULL) AS n_quarantined, count(position) AS n_students
FROM files LEFT JOIN students USING (file_id) GROUP BY ALL
"""

MIRRORED_OBJECTS = f"""
SELECT object_key, version_id, last_modified, n_bytes, digest FROM {CURRENT_OBJECTS}
"""

ANNOUNCED_VERSIONS = f"""
{WITH_FEEDS}
SELECT feed_id, feed_version, min(polled_at) AS first_polled_at, digest IS NOT NULL AS landed,
       digest
FROM polls LEFT JOIN served USING (feed_id, feed_version) GROUP BY feed_id, feed_version, digest
"""

_STORE_TABLES = {
    "employees": "employee_id, first_name, last_name, job_title, reports_to, hired_at, email",
    "customers": "customer_id, first_name, last_name, company, address, city, country,"
    " postal_code, phone, email, support_rep_id",
    "tracks": "track_id, track_name, album_id, genre_id, composer, duration_ms, size_bytes,"
    " unit_price",
    "invoices": "invoice_id, customer_id, invoice_date, billing_city, billing_country, total",
    "invoice_items": "invoice_line_id, invoice_id, track_id, unit_price, quantity",
}
_REPLICA_TABLE = """
SELECT '{table}' AS table_name, {key} AS row_id, change_id, {columns} FROM (
    SELECT * FROM (
        SELECT *, 'insert' AS operation FROM {table}
        UNION ALL BY NAME
        SELECT * FROM store_changes
        WHERE committed_at IS NOT NULL AND table_name = '{table}' AND {key} IS NOT NULL
          AND operation IN ('insert', 'update', 'delete')
    ) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY committed_at DESC, change_id DESC) = 1
) WHERE operation <> 'delete'
"""
REPLICA_ROWS = "UNION ALL BY NAME".join(
    _REPLICA_TABLE.format(table=table, key=columns.split(",")[0], columns=columns)
    for table, columns in _STORE_TABLES.items()
)
