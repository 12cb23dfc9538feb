"""DuckDB reference queries that the tests compare against each stream's final output."""

from shelftally.plans.sql import DEPOT_OF_SITE, FIRST_COUNTS, LOAD_COUNTS

STREAM_COUNTS = LOAD_COUNTS

STREAM_DISCREPANCIES = f"""
WITH totals AS (
    SELECT sku, site, CAST(sum(qty) AS BIGINT) AS counted_qty,
           CAST(max(counted_at) AS DATE) AS count_date
    FROM ({FIRST_COUNTS}) GROUP BY sku, site
)
SELECT t.*, b.qty AS book_qty, b.qty - counted_qty AS discrepancy
FROM totals t
LEFT JOIN stored_products p ON p.sku = t.sku
LEFT JOIN stored_snapshots b
       ON b.sku = p.sku AND b.snapshot_date = count_date AND b.depot = {DEPOT_OF_SITE}
WHERE b.qty IS DISTINCT FROM counted_qty
"""

STREAM_COUNT_ACTIVITY = """
SELECT site_id, date_trunc('hour', counted_at) AS hour_start, count(*) AS submitted_rows,
       count(DISTINCT user_id) AS operators, CAST(coalesce(sum(qty), 0) AS BIGINT) AS counted_qty,
       count(*) FILTER (modified_at > counted_at + INTERVAL 24 HOUR) AS delayed_rows
FROM src_counts WHERE counted_at IS NOT NULL GROUP BY 1, 2
"""
