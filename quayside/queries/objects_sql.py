"""DuckDB reference SQL for the queries in `quayside.queries.objects` that need no CSV parsing."""

# Point-in-time listing of the objects under the sales prefix, as of {time} (exclusive).
_LISTING = """(
SELECT *, object_key[20:] AS relative_key, octet_length(content) AS n_bytes, md5(content) AS digest
FROM sales_objects
WHERE last_modified < '{time}'
  AND starts_with(object_key, 'organization/sales/') AND NOT ends_with(object_key, '/')
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY last_modified DESC, version_id DESC) = 1
    AND content IS NOT NULL
)"""

CURRENT_OBJECTS = _LISTING.format(time="infinity")

INVENTORY = f"SELECT object_key, n_bytes, last_modified FROM {CURRENT_OBJECTS}"

SNAPSHOT = f"SELECT relative_key, n_bytes, digest FROM {CURRENT_OBJECTS}"

DATED_COPIES = " UNION ALL ".join(
    f"""SELECT DATE '{day}' AS ingestion_date, relative_key, n_bytes, digest
        FROM {_LISTING.format(time=day)}"""
    for day in ["2025-10-01", "2025-11-01", "2025-12-08"]
)

SYNC_ACTIONS = f"""
SELECT object_key,
       CASE WHEN earlier.content IS NULL THEN 'added' WHEN later.content IS NULL THEN 'deleted'
            WHEN earlier.content <> later.content THEN 'replaced' ELSE 'unchanged' END AS action,
       later.digest
FROM {_LISTING.format(time="2025-11-01")} earlier FULL JOIN {CURRENT_OBJECTS} later
USING (object_key)
"""

DUPLICATE_DELIVERIES = f"""
SELECT object_key,
       first(object_key) OVER (PARTITION BY content ORDER BY last_modified, version_id)
           AS original_key,
       n_bytes, digest
FROM {CURRENT_OBJECTS} WHERE n_bytes > 0 QUALIFY object_key <> original_key
"""
