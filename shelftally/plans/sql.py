"""DuckDB SQL reference implementations of this package's jobs, used by tests to verify results."""

from shelftally.schemas import REMOTE_TABLES

# Shared SQL fragments.

DEPOT_OF_SITE = "CASE WHEN site = 'Rende' THEN '00' ELSE 'FE' END"
KEY = "sku, section, site, location, operator"
_COUNT_COLUMNS = (
    "sku, qty, location, section, site, counted_at, modified_at, note, operator"
)
_RUN_TIME = "TIMESTAMP '2024-04-14 06:00:00'"

ENRICHED_COUNTS = """
SELECT c.*, coalesce(p.code, p.legacy_code) AS sku, s.name AS site, u.username AS operator
FROM src_counts c
LEFT JOIN src_products p ON p.id = c.product_id
LEFT JOIN src_sites s ON s.id = c.site_id
LEFT JOIN src_users u ON u.id = c.user_id
"""

IS_VALID = """(
    sku IS NOT NULL AND qty IS NOT NULL AND location IS NOT NULL AND section IS NOT NULL
    AND site IS NOT NULL AND counted_at IS NOT NULL AND modified_at IS NOT NULL
    AND operator IS NOT NULL
)"""

VALID_COUNTS = f"""
SELECT sku, qty, location, section, site, date_trunc('second', counted_at) AS counted_at,
       date_trunc('second', modified_at) AS modified_at, note, operator
FROM ({ENRICHED_COUNTS})
WHERE {IS_VALID}
"""

FIRST_COUNTS = f"""
SELECT * FROM ({VALID_COUNTS})
QUALIFY row_number() OVER (
    PARTITION BY {KEY} ORDER BY counted_at, modified_at, qty, note NULLS FIRST) = 1
"""

PLACED_COUNTS = f"""
SELECT c.*, {DEPOT_OF_SITE} AS expected_depot, CAST(counted_at AS DATE) AS count_date,
       CAST(sum(qty) OVER (PARTITION BY sku, site) AS BIGINT) AS total_counted_qty,
       coalesce(marked, false) AS corrected
FROM stored_counts c
LEFT JOIN (SELECT {KEY}, true AS marked FROM stored_corrections) USING ({KEY})
"""

ASSESSED_COUNTS = f"""
SELECT c.*, p.alt_code, p.description, b.qty AS book_qty, b.depot, b.snapshot_date,
       b.qty - c.total_counted_qty AS discrepancy
FROM ({PLACED_COUNTS}) c
LEFT JOIN stored_products p ON p.sku = c.sku
LEFT JOIN stored_snapshots b
       ON b.sku = p.sku AND b.snapshot_date = c.count_date AND b.depot = c.expected_depot
"""

IS_OPEN = "(discrepancy IS DISTINCT FROM 0 AND NOT corrected)"

# Job queries.

RECONCILE = f"""
SELECT sku, alt_code, description, qty AS counted_qty, total_counted_qty, book_qty, discrepancy,
       site, location, section, depot, counted_at, snapshot_date, note, operator
FROM ({ASSESSED_COUNTS})
WHERE {IS_OPEN}
"""

REPORT_FOR_DISPLAY = f"""
SELECT * REPLACE (
    if(length(description) > 50, substring(description, 1, 50) || '...', description)
    AS description)
FROM ({RECONCILE})
"""

REVIEW_COLUMN_WIDTHS = f"""
WITH longest AS (
    SELECT [0, max(length(sku)), max(length(alt_code)), max(length(description)),
            max(length(counted_qty::TEXT)), max(length(total_counted_qty::TEXT)),
            max(length(book_qty::TEXT)), max(length(discrepancy::TEXT)), max(length(site)),
            max(length(location)), max(length(section::TEXT)), max(length(depot)),
            if(count(counted_at) > 0, 19, 0), if(count(snapshot_date) > 0, 10, 0),
            max(length(note)), max(length(operator))] AS lengths,
           ['Corretto', 'sku', 'uf_cod', 'descrizione', 'qta_rilevata', 'totale_qta_rilevata',
            'qta_ts', 'discrepanza', 'sede', 'luogo', 'sez', 'deposito', 'data_rilevazione',
            'data_ts', 'note_rilevazione', 'operatore'] AS headers
    FROM ({RECONCILE})
)
SELECT CAST(col_no AS INTEGER) AS col_no, header,
       CAST(2 + greatest(length(header), longest_value) AS INTEGER) AS width
FROM (SELECT unnest(range(1, 17)) AS col_no, unnest(headers) AS header,
             unnest(lengths) AS longest_value
      FROM longest)
"""

EXTRACT_COUNTS = f"SELECT {_COUNT_COLUMNS} FROM ({ENRICHED_COUNTS})"

REJECTED_COUNTS = f"""
SELECT product_id, site_id, user_id, qty, section, location, note, counted_at, modified_at,
       concat_ws(',', if(sku IS NULL, 'sku', NULL), if(qty IS NULL, 'qty', NULL),
                 if(location IS NULL, 'location', NULL), if(section IS NULL, 'section', NULL),
                 if(site IS NULL, 'site', NULL), if(counted_at IS NULL, 'counted_at', NULL),
                 if(modified_at IS NULL, 'modified_at', NULL),
                 if(operator IS NULL, 'operator', NULL)) AS missing
FROM ({ENRICHED_COUNTS})
WHERE NOT {IS_VALID}
"""

LOAD_COUNTS = f"""
SELECT {_COUNT_COLUMNS} FROM stored_counts
UNION ALL
SELECT {_COUNT_COLUMNS} FROM ({FIRST_COUNTS}) ANTI JOIN stored_counts USING ({KEY})
"""

SYNC_PRODUCTS = f"""
WITH missing AS (SELECT sku FROM stored_counts EXCEPT SELECT sku FROM stored_products),
fetched AS (
    SELECT coalesce(code, legacy_code) AS sku, alt_code, description
    FROM src_products
    WHERE description IS NOT NULL
      AND (code IN (SELECT sku FROM missing) OR legacy_code IN (SELECT sku FROM missing))
    QUALIFY row_number() OVER (PARTITION BY coalesce(code, legacy_code) ORDER BY id) = 1
)
SELECT sku, alt_code, description, loaded_at FROM stored_products
UNION ALL
SELECT sku, alt_code, description, {_RUN_TIME} FROM fetched ANTI JOIN stored_products USING (sku)
"""

UPSERT_COUNTS = f"""
WITH candidates AS (
    SELECT * FROM ({VALID_COUNTS})
    QUALIFY row_number() OVER (
        PARTITION BY {KEY}
        ORDER BY modified_at DESC, counted_at DESC, qty DESC, note DESC NULLS LAST) = 1
),
changes AS (
    SELECT c.*, if(s.qty IS NULL, 'inserted', 'updated') AS outcome
    FROM candidates c LEFT JOIN stored_counts s USING ({KEY})
    WHERE s.qty IS NULL OR c.modified_at > s.modified_at
)
SELECT {_COUNT_COLUMNS}, outcome FROM changes
UNION ALL
SELECT {_COUNT_COLUMNS}, 'kept' FROM stored_counts ANTI JOIN changes USING ({KEY})
"""

UPSERT_PRODUCTS = f"""
WITH entries AS (
    SELECT coalesce(code, legacy_code) AS sku, alt_code, description
    FROM src_products
    WHERE description IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coalesce(code, legacy_code) ORDER BY id) = 1
),
changes AS (
    SELECT e.*, {_RUN_TIME} AS loaded_at, if(p.sku IS NULL, 'inserted', 'updated') AS outcome
    FROM entries e LEFT JOIN stored_products p ON p.sku = e.sku
    WHERE CASE WHEN p.sku IS NULL THEN e.sku IN (SELECT sku FROM stored_counts)
               ELSE e.alt_code IS DISTINCT FROM p.alt_code OR e.description != p.description END
)
SELECT * FROM changes
UNION ALL
SELECT sku, alt_code, description, loaded_at, 'kept'
FROM stored_products ANTI JOIN changes USING (sku)
"""

# Individual pipeline steps.

NEW_FILES = """
SELECT feed, file_name, modified_at
FROM (SELECT 'ts_by_date' AS feed, file_name, modified_at FROM stock_files
      UNION ALL
      SELECT 'corrected', file_name, modified_at FROM review_files)
ANTI JOIN file_ledger USING (feed, file_name)
WHERE ends_with(file_name, '.xlsx') AND NOT starts_with(file_name, '~$')
"""

DEDUP_FIRST_WINS = FIRST_COUNTS

APPEND_IF_ABSENT = f"""
SELECT {_COUNT_COLUMNS} FROM ({FIRST_COUNTS}) ANTI JOIN stored_counts USING ({KEY})
"""

LOOKUP_BY_EITHER_CODE = """
SELECT m.sku AS matched_code, id, coalesce(code, legacy_code) AS sku, alt_code, description
FROM (SELECT sku FROM stored_counts EXCEPT SELECT sku FROM stored_products) m
JOIN src_products ON m.sku IN (code, legacy_code)
"""

SITE_TOTALS = """
SELECT sku, site, CAST(sum(qty) AS BIGINT) AS counted_qty, count(*) AS count_rows,
       CAST(min(counted_at) AS DATE) AS first_date, CAST(max(counted_at) AS DATE) AS count_date
FROM stored_counts GROUP BY sku, site
"""

MATCH_SNAPSHOT = f"""
SELECT DISTINCT sku, site, count_date, expected_depot AS depot,
       description IS NOT NULL AS has_product, total_counted_qty, book_qty, discrepancy
FROM ({ASSESSED_COUNTS})
"""

EXCLUDE_CORRECTED = (
    f"SELECT {_COUNT_COLUMNS} FROM ({PLACED_COUNTS}) WHERE NOT corrected"
)

REVIEW_SHEET = f"""
SELECT CAST(NULL AS TEXT) AS Corretto, *
FROM ({RECONCILE}) report (
    sku, uf_cod, descrizione, qta_rilevata, totale_qta_rilevata, qta_ts, discrepanza, sede, luogo,
    sez, deposito, data_rilevazione, data_ts, note_rilevazione, operatore)
"""

_IS_CLOSED = "counted_at < TIMESTAMP '2024-04-01'"

CLOSE_STOCKTAKE = " UNION ALL ".join(f"""(
    WITH src_counts AS (FROM main.src_counts WHERE ({_IS_CLOSED}) = {closed}),
    stored_counts AS (FROM main.stored_counts WHERE ({_IS_CLOSED}) = {closed}),
    stored_corrections AS (
        SELECT m.* FROM main.stored_corrections m LEFT JOIN main.stored_counts USING ({KEY})
        WHERE coalesce({_IS_CLOSED}, true) = {closed}
    ),
    loaded AS ({LOAD_COUNTS})
    SELECT '{name}' AS stocktake, * FROM (WITH stored_counts AS (FROM loaded) {RECONCILE})
    )""" for name, closed in (("closed", "true"), ("current", "false")))

_ID_SOURCES = {
    "product_id": "src_products",
    "site_id": "src_sites",
    "user_id": "src_users",
}
_UNKNOWN_ROWS = {
    name: f"count({name}) - count(*) FILTER ({name} IN (SELECT id FROM {source}))"
    for name, source in _ID_SOURCES.items()
}

MIRROR_REMOTE = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_rows, count(DISTINCT {name}) AS distinct_values,
           CAST({_UNKNOWN_ROWS.get(name, "NULL")} AS BIGINT) AS unknown_rows
    FROM {table.name}""" for table in REMOTE_TABLES for name in table.columns)
