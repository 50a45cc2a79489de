"""DuckDB reference SQL for the queries in `quayside.queries.feeds` that need no unzipping."""

WITH_FEEDS = r"""
WITH polls AS (
    SELECT feed_id, number::BIGINT AS feed_version, polled_at
    FROM (SELECT *, trim(body, E' \t\r\n') AS number FROM feed_pointers)
    WHERE regexp_full_match(number, '[0-9]{1,18}')
), pointers AS (
    SELECT feed_id, last(feed_version ORDER BY polled_at, feed_version) AS latest,
           last(feed_version ORDER BY polled_at, feed_version) FILTER (polled_at < '2025-11-01')
               AS latest_in_october
    FROM polls GROUP BY feed_id
), served AS (
    SELECT feed_id, feed_version, published_at, octet_length(content) AS n_bytes,
           md5(content) AS digest
    FROM feed_archives WHERE http_status = 200 AND octet_length(content) > 0
)"""

_RESPONSE_COLUMNS = """
    if(answer.published_at IS NULL, 404, http_status) AS http_status, digest IS NOT NULL AS ok,
    n_bytes, digest
FROM requests
LEFT JOIN feed_archives answer USING (feed_id, feed_version)
LEFT JOIN served USING (feed_id, feed_version)
"""

LATEST_DOWNLOADS = f"""
{WITH_FEEDS}, requests AS (SELECT feed_id, latest AS feed_version FROM pointers)
SELECT feed_id, feed_version, {_RESPONSE_COLUMNS}
"""

RANGE_DOWNLOADS = f"""
{WITH_FEEDS}, requests AS (
    SELECT feed_id, unnest(range(930, 940)) AS feed_version FROM feed_archives GROUP BY feed_id
)
SELECT feed_id, feed_version, 'static/' || feed_version || '/google_transit.zip' AS url_path,
{_RESPONSE_COLUMNS}
"""

RECENT_ARCHIVES = f"""
{WITH_FEEDS}
SELECT feed_id, feed_version, n_bytes, digest
FROM served JOIN pointers USING (feed_id) WHERE feed_version BETWEEN latest - 9 AND latest
"""

LANDING_DECISIONS = f"""
{WITH_FEEDS}, per_feed AS (
    SELECT feed_id, latest, max(feed_version) FILTER (held) AS latest_held,
           count(*) FILTER (held) AS n_held,
           count(*) FILTER (feed_version = latest) > 0 AS can_land,
           count(*) FILTER (feed_version = latest AND held IS NOT TRUE) > 0 AS is_new
    FROM (SELECT *, published_at < '2025-11-01'
                    AND feed_version BETWEEN latest_in_october - 9 AND latest_in_october AS held
          FROM pointers LEFT JOIN served USING (feed_id))
    GROUP BY feed_id, latest
)
SELECT run_no, feed_id, latest AS latest_available,
       if(run_no = 2 AND is_new, greatest(latest, latest_held), latest_held) AS latest_landed,
       CASE WHEN NOT can_land THEN 'failed' WHEN run_no = 1 AND is_new THEN 'loaded'
            ELSE 'already_ingested' END AS action,
       n_held + is_new::INT AS n_landed
FROM (SELECT *, unnest([1, 2]) AS run_no FROM per_feed)
"""

BATCHED_ARCHIVES = f"""
{WITH_FEEDS}
SELECT feed_id, feed_version, if(published_at < '2025-10-15', 1, 2) AS batch_no, n_bytes, digest
FROM served
"""

LANDED_VERSIONS = f"""
{WITH_FEEDS}
SELECT feed_id, feed_version,
       feed_version = max(feed_version) OVER (PARTITION BY feed_id) AS is_latest
FROM served
"""

PENDING_VERSIONS = f"""
{WITH_FEEDS}, held AS (SELECT feed_id, feed_version FROM served WHERE published_at < '2025-11-01')
SELECT *, EXISTS (FROM held WHERE held.feed_id = pending.feed_id
                              AND held.feed_version > pending.feed_version) AS is_gap
FROM (SELECT feed_id, feed_version FROM feed_archives
      UNION SELECT feed_id, feed_version FROM polls
      EXCEPT FROM held) pending
"""

GAP_REQUESTS = f"""
{WITH_FEEDS}, held AS (
    SELECT feed_id, feed_version FROM served SEMI JOIN polls USING (feed_id, feed_version)
), requests AS (
    SELECT feed_id, unnest(range(min(feed_version), max(feed_version))) AS feed_version
    FROM held GROUP BY feed_id
    EXCEPT FROM held
)
SELECT feed_id, feed_version, if(digest IS NULL, 'failed', 'loaded') AS action, digest
FROM requests LEFT JOIN served USING (feed_id, feed_version)
"""

RETAINED_VERSIONS = f"""
{WITH_FEEDS}
SELECT feed_id, count(*) FILTER (NOT kept) AS n_removed, count(*) FILTER (kept) AS n_kept,
       min(feed_version) FILTER (kept) AS oldest_kept, max(feed_version) AS newest_kept,
       (sum(n_bytes) FILTER (kept))::BIGINT AS bytes_kept
FROM (SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY feed_version DESC) <= 10 AS kept
      FROM served)
GROUP BY feed_id
"""

ZONE_FILES = f"""
{WITH_FEEDS}
SELECT feed_id, feed_version, n_bytes,
       if(row_number() OVER (PARTITION BY feed_id ORDER BY feed_version DESC) <= 10, 'ok', 'unused')
           AS verdict
FROM served
"""
