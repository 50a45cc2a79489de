"""DuckDB reference SQL for the queries in `quayside.queries.runs` that need no file parsing."""

_INCREMENTAL = [
    f"""SELECT run_no, '{table}' AS table_name,
               [NULL, first_mark, last_mark][run_no] AS mark_before,
               [n_first, n_all - n_first, 0][run_no] AS n_written,
               [n_first, n_all, n_all][run_no] AS n_stored
        FROM (SELECT unnest([1, 2, 3]) AS run_no, max({cursor}) AS last_mark, count(*) AS n_all,
                     max({cursor}) FILTER ({cursor} < '2025-11-01') AS first_mark,
                     count(*) FILTER ({cursor} IS NULL OR {cursor} < '2025-11-01') AS n_first
              FROM {table})"""
    for table, cursor in [("coffee_sales", "recorded_at"), ("invoices", "invoice_date")]
]
_FULL = [
    f"SELECT unnest([1, 2, 3]), '{table}', NULL, count(*), count(*) FROM {table}"
    for table in ["customers", "tracks"]
]

LOAD_REPORTS = " UNION ALL ".join(_INCREMENTAL + _FULL)
