"""What the reports return, stated plainly in DuckDB SQL. The tests compare the two."""

from shelftally.plans.sql import (
    ASSESSED_COUNTS,
    DEPOT_OF_SITE,
    ENRICHED_COUNTS,
    FIRST_COUNTS,
    IS_OPEN,
    IS_VALID,
    KEY,
    PLACED_COUNTS,
    VALID_COUNTS,
)

# Workbooks and loads.

PENDING_FILES = """
WITH files AS (
    SELECT 'ts_by_date' AS feed, file_name, modified_at FROM stock_files
    UNION ALL
    SELECT 'corrected', file_name, modified_at FROM review_files
)
SELECT coalesce(f.feed, l.feed) AS feed, coalesce(f.file_name, l.file_name) AS file_name,
       CASE WHEN f.feed IS NULL THEN 'gone'
            WHEN NOT ends_with(f.file_name, '.xlsx') OR starts_with(f.file_name, '~$')
                THEN 'ignored'
            WHEN l.feed IS NULL THEN 'new'
            WHEN modified_at > loaded_at THEN 'edited'
            ELSE 'loaded' END AS status,
       modified_at, loaded_at
FROM files f FULL JOIN file_ledger l ON l.feed = f.feed AND l.file_name = f.file_name
"""

DAILY_BOOK_TOTALS = """
WITH stored AS (
    SELECT snapshot_date, count(*) AS n, sum(qty) AS qty FROM stored_snapshots GROUP BY 1
),
loaded AS (
    SELECT CAST(try_strptime(regexp_extract(file_name, '[0-9]{2}-[0-9]{2}-[0-9]{4}'), '%d-%m-%Y')
                AS DATE) AS snapshot_date,
           count(*) AS files
    FROM file_ledger WHERE feed = 'ts_by_date' GROUP BY 1
)
SELECT snapshot_date, coalesce(n, 0) AS row_count, CAST(coalesce(qty, 0) AS BIGINT) AS total_qty,
       coalesce(files, 0) AS ledger_files
FROM stored FULL JOIN loaded USING (snapshot_date)
WHERE snapshot_date IS NOT NULL
"""

COUNT_LOAD_AUDIT = f"""
WITH classed AS (
    SELECT site,
           CASE WHEN NOT {IS_VALID} THEN 'rejected'
                WHEN held THEN 'stored'
                WHEN row_number() OVER (PARTITION BY {KEY}, {IS_VALID}) > 1 THEN 'repeated'
                ELSE 'added' END AS fate
    FROM ({ENRICHED_COUNTS})
    LEFT JOIN (SELECT {KEY}, true AS held FROM stored_counts) USING ({KEY})
)
SELECT site, count(*) AS source_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'stored') AS stored_rows,
       count(*) FILTER (fate = 'repeated') AS repeated_rows,
       count(*) FILTER (fate = 'added') AS added_rows
FROM classed GROUP BY site
"""

SOURCE_COUNT_DRIFT = f"""
SELECT {KEY},
       CASE WHEN s.qty IS NULL THEN 'new' WHEN f.qty IS NULL THEN 'gone' ELSE 'edited' END AS drift,
       s.qty AS stored_qty, f.qty AS source_qty
FROM stored_counts s FULL JOIN ({FIRST_COUNTS}) f USING ({KEY})
WHERE s.qty IS DISTINCT FROM f.qty OR s.counted_at != f.counted_at
   OR s.modified_at != f.modified_at OR s.note IS DISTINCT FROM f.note
"""

CHECK_STORE = f"""
SELECT 'file_ledger' AS table_name, count(*) AS row_count,
       count(*) - count(DISTINCT (feed, file_name)) AS repeated_rows,
       count(*) FILTER (feed IS NULL OR file_name IS NULL) AS incomplete_rows
FROM file_ledger
UNION ALL
SELECT 'stored_snapshots', count(*), count(*) - count(DISTINCT (sku, snapshot_date, depot)),
       count(*) FILTER (sku IS NULL OR snapshot_date IS NULL OR qty IS NULL OR depot IS NULL)
FROM stored_snapshots
UNION ALL
SELECT 'stored_counts', count(*), count(*) - count(DISTINCT ({KEY})),
       count(*) FILTER (NOT {IS_VALID})
FROM stored_counts
UNION ALL
SELECT 'stored_products', count(*), count(*) - count(DISTINCT [sku]),
       count(*) FILTER (sku IS NULL OR description IS NULL)
FROM stored_products
UNION ALL
SELECT 'stored_corrections', count(*), count(*) - count(DISTINCT ({KEY})),
       count(*) FILTER (sku IS NULL OR section IS NULL OR site IS NULL OR location IS NULL
                        OR operator IS NULL)
FROM stored_corrections
"""

# Positions and depots.

STOCK_POSITIONS = f"""
WITH totals AS (
    SELECT sku, site, CAST(sum(qty) AS BIGINT) AS counted_qty,
           CAST(max(counted_at) AS DATE) AS count_date, count(*) AS count_rows
    FROM stored_counts GROUP BY sku, site
)
SELECT t.sku, site, counted_qty, count_date, b.qty AS book_qty, b.qty - counted_qty AS discrepancy,
       count_rows,
       CASE WHEN b.qty > counted_qty THEN 'shortage' WHEN b.qty < counted_qty THEN 'surplus'
            WHEN b.qty = counted_qty THEN 'balanced' ELSE 'no_book' END AS status
FROM totals t
LEFT JOIN stored_products p ON p.sku = t.sku
LEFT JOIN stored_snapshots b
       ON b.sku = p.sku AND b.snapshot_date = count_date AND b.depot = {DEPOT_OF_SITE}
"""

SITE_ACCURACY = f"""
SELECT site, count(*) AS positions,
       count(*) FILTER (status = 'balanced') AS balanced,
       count(*) FILTER (status = 'shortage') AS shortages,
       count(*) FILTER (status = 'surplus') AS surpluses,
       count(*) FILTER (status = 'no_book') AS no_book,
       CAST(coalesce(sum(discrepancy) FILTER (discrepancy > 0), 0) AS BIGINT) AS shortage_qty,
       CAST(coalesce(sum(-discrepancy) FILTER (discrepancy < 0), 0) AS BIGINT) AS surplus_qty,
       count(*) FILTER (status = 'balanced') / nullif(count(book_qty), 0) AS accuracy
FROM ({STOCK_POSITIONS}) GROUP BY ROLLUP (site)
"""

OPEN_POSITIONS = f"""
SELECT * FROM ({STOCK_POSITIONS})
JOIN (SELECT sku, site, count(*) AS open_counts
      FROM stored_counts ANTI JOIN stored_corrections USING ({KEY})
      GROUP BY sku, site) USING (sku, site)
WHERE discrepancy != 0
"""

TOP_DISCREPANCIES = f"""
SELECT site,
       CAST(row_number() OVER (PARTITION BY site ORDER BY abs(discrepancy) DESC, sku) AS INTEGER)
           AS priority,
       sku, description, counted_qty, book_qty, discrepancy, open_counts
FROM ({OPEN_POSITIONS}) JOIN stored_products USING (sku)
QUALIFY priority <= 20
"""

MOVING_STOCK_COUNTS = f"""
WITH spans AS (
    SELECT sku, site, CAST(min(counted_at) AS DATE) AS first_date,
           CAST(max(counted_at) AS DATE) AS last_date, CAST(sum(qty) AS BIGINT) AS counted_qty
    FROM stored_counts GROUP BY sku, site
)
SELECT s.sku, site, first_date, last_date, counted_qty, min(qty) AS min_book_qty,
       max(qty) AS max_book_qty, counted_qty BETWEEN min(qty) AND max(qty) AS within_range
FROM spans s
JOIN stored_snapshots b ON b.sku = s.sku AND b.depot = {DEPOT_OF_SITE}
                       AND b.snapshot_date BETWEEN first_date AND last_date
GROUP BY s.sku, site, first_date, last_date, counted_qty
HAVING min(qty) != max(qty)
"""

RECONCILE_LATEST_COUNTS = f"""
WITH latest AS (
    SELECT * FROM ({VALID_COUNTS})
    QUALIFY row_number() OVER (PARTITION BY sku, site, location, section
                               ORDER BY counted_at DESC, modified_at DESC, qty DESC) = 1
),
totals AS (
    SELECT sku, site, count(*) AS shelves, CAST(sum(qty) AS BIGINT) AS counted_qty,
           CAST(max(counted_at) AS DATE) AS count_date
    FROM latest GROUP BY sku, site
)
SELECT t.*, b.qty AS book_qty, b.qty - counted_qty AS discrepancy
FROM totals t
LEFT JOIN stored_products p ON p.sku = t.sku
LEFT JOIN stored_snapshots b
       ON b.sku = p.sku AND b.snapshot_date = count_date AND b.depot = {DEPOT_OF_SITE}
WHERE b.qty IS DISTINCT FROM counted_qty
"""

MIXED_UP_SKUS = f"""
WITH places AS (
    SELECT DISTINCT sku, site, location, section, discrepancy
    FROM stored_counts JOIN ({STOCK_POSITIONS}) USING (sku, site)
)
SELECT site, a.sku AS short_sku, b.sku AS over_sku, a.discrepancy AS qty, count(*) AS shared_places
FROM places a JOIN places b USING (site, location, section)
WHERE a.discrepancy > 0 AND b.discrepancy = -a.discrepancy
GROUP BY site, a.sku, b.sku, a.discrepancy
"""

COMPARED_DEPOTS = f"""
WITH totals AS (
    SELECT sku, {DEPOT_OF_SITE} AS depot, count(DISTINCT site) AS sites,
           CAST(sum(qty) AS BIGINT) AS counted_qty, CAST(max(counted_at) AS DATE) AS count_date
    FROM stored_counts GROUP BY 1, 2
)
SELECT t.*, b.qty AS book_qty, b.qty - counted_qty AS discrepancy
FROM totals t
LEFT JOIN stored_snapshots b ON b.sku = t.sku AND b.depot = t.depot AND b.snapshot_date = count_date
"""

RECONCILE_BY_DEPOT = (
    f"SELECT * FROM ({COMPARED_DEPOTS}) WHERE discrepancy IS DISTINCT FROM 0"
)

OFFSETTING_DEPOTS = f"""
WITH compared AS ({COMPARED_DEPOTS})
SELECT sku, a.depot AS from_depot, b.depot AS to_depot, a.discrepancy AS shortage_qty,
       -b.discrepancy AS surplus_qty, least(a.discrepancy, -b.discrepancy) AS transfer_qty,
       a.discrepancy + b.discrepancy AS remaining
FROM compared a JOIN compared b USING (sku)
WHERE a.discrepancy > 0 AND b.discrepancy < 0
"""

UNCOUNTED_STOCK = f"""
WITH latest AS (
    SELECT * FROM stored_snapshots
    QUALIFY row_number() OVER (PARTITION BY sku, depot ORDER BY snapshot_date DESC) = 1
)
SELECT b.sku, depot, snapshot_date, qty AS book_qty, description
FROM latest b LEFT JOIN stored_products p ON p.sku = b.sku
WHERE qty != 0
  AND NOT EXISTS (SELECT 1 FROM stored_counts c WHERE c.sku = b.sku AND {DEPOT_OF_SITE} = b.depot)
"""

COUNT_COVERAGE = f"""
WITH marked AS (
    SELECT b.*, b.qty > 0 AND EXISTS (
               SELECT 1 FROM stored_counts c
               WHERE c.sku = b.sku AND {DEPOT_OF_SITE} = b.depot
                 AND CAST(c.counted_at AS DATE) <= b.snapshot_date) AS covered
    FROM stored_snapshots b
)
SELECT depot, snapshot_date, count(*) FILTER (qty > 0) AS stocked_skus,
       CAST(coalesce(sum(qty) FILTER (qty > 0), 0) AS BIGINT) AS stocked_qty,
       count(*) FILTER (covered) AS covered_skus,
       CAST(coalesce(sum(qty) FILTER (covered), 0) AS BIGINT) AS covered_qty,
       count(*) FILTER (covered) / nullif(count(*) FILTER (qty > 0), 0) AS coverage
FROM marked GROUP BY depot, snapshot_date
"""

# The books.

UNMATCHED_BOOK_REASONS = f"""
SELECT {KEY}, count_date, expected_depot,
       CASE WHEN sku NOT IN (SELECT sku FROM stored_products) THEN 'no_product'
            WHEN NOT EXISTS (SELECT 1 FROM stored_snapshots b
                             WHERE b.depot = c.expected_depot AND b.snapshot_date = c.count_date)
                THEN 'no_delivery'
            WHEN sku NOT IN (SELECT sku FROM stored_snapshots) THEN 'unknown_sku'
            WHEN NOT EXISTS (SELECT 1 FROM stored_snapshots b
                             WHERE b.depot = c.expected_depot AND b.sku = c.sku)
                THEN 'other_depot'
            ELSE 'not_listed_that_day' END AS reason
FROM ({ASSESSED_COUNTS}) c
WHERE book_qty IS NULL AND NOT corrected
"""

RECONCILE_AS_OF = f"""
SELECT c.sku, section, site, location, operator, counted_at, total_counted_qty, b.snapshot_date,
       CAST(count_date - b.snapshot_date AS INTEGER) AS age_days, b.qty AS book_qty,
       b.qty - total_counted_qty AS discrepancy
FROM ({PLACED_COUNTS}) c
ASOF LEFT JOIN (SELECT * FROM stored_snapshots SEMI JOIN stored_products USING (sku)) b
       ON b.sku = c.sku AND b.depot = c.expected_depot AND c.count_date >= b.snapshot_date
WHERE b.qty IS DISTINCT FROM total_counted_qty AND NOT corrected
"""

_BOOK_STEPS = """
SELECT sku, depot, snapshot_date, qty, lag(snapshot_date) OVER series AS previous_date,
       lag(qty) OVER series AS previous_qty, qty - lag(qty) OVER series AS movement
FROM stored_snapshots
WINDOW series AS (PARTITION BY sku, depot ORDER BY snapshot_date)
"""

BOOK_STOCK_MOVEMENTS = f"SELECT * FROM ({_BOOK_STEPS}) WHERE movement != 0"

SNAPSHOT_GAPS = f"""
SELECT sku, s.depot, previous_date AS last_seen, s.snapshot_date AS next_seen,
       count(*) AS missed_days, previous_qty AS last_qty, qty AS next_qty
FROM ({_BOOK_STEPS}) s
JOIN (SELECT DISTINCT depot, snapshot_date FROM stored_snapshots) d
  ON d.depot = s.depot AND d.snapshot_date > previous_date AND d.snapshot_date < s.snapshot_date
GROUP BY sku, s.depot, previous_date, s.snapshot_date, previous_qty, qty
"""

NEGATIVE_STOCK_SPELLS = """
WITH negative AS (
    SELECT *, (SELECT min(n.snapshot_date) FROM stored_snapshots n
               WHERE n.sku = b.sku AND n.depot = b.depot AND n.qty >= 0
                 AND n.snapshot_date > b.snapshot_date) AS recovered_on
    FROM stored_snapshots b WHERE qty < 0
)
SELECT sku, depot, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*) AS snapshots, min(qty) AS lowest_qty, recovered_on
FROM negative GROUP BY sku, depot, recovered_on
"""

# The review process.

PLACE_ROLLUP = f"""
SELECT CAST(3 - grouping(site) - grouping(location) - grouping(section) AS INTEGER) AS depth,
       site, location, section, count(*) AS count_rows, count(DISTINCT sku) AS skus,
       CAST(coalesce(sum(qty), 0) AS BIGINT) AS counted_qty,
       count(*) FILTER {IS_OPEN} AS open_rows
FROM ({ASSESSED_COUNTS}) GROUP BY ROLLUP (site, location, section)
"""

REVIEW_BACKLOG = f"""
SELECT site, CAST(floor((DATE '2024-04-14' - count_date) / 7) AS INTEGER) AS age_weeks,
       count(*) AS open_rows, count(DISTINCT sku) AS skus,
       count(*) FILTER (discrepancy IS NULL) AS no_book_rows, min(counted_at) AS oldest_counted_at
FROM ({ASSESSED_COUNTS}) WHERE {IS_OPEN} GROUP BY 1, 2
"""

REVIEW_TURNAROUND = f"""
WITH waits AS (
    SELECT site, epoch_us(loaded_at) - epoch_us(counted_at) AS micros
    FROM stored_counts JOIN stored_corrections USING ({KEY})
    WHERE loaded_at IS NOT NULL
)
SELECT site, count(*) AS corrections, sum(micros) / 1e6 / count(*) / 3600 AS mean_hours,
       list(micros ORDER BY micros)[(count(*) + 1) // 2] / 1e6 / 3600 AS median_hours,
       list(micros ORDER BY micros)[(9 * count(*) + 9) // 10] / 1e6 / 3600 AS p90_hours,
       max(micros) / 1e6 / 3600 AS max_hours
FROM waits GROUP BY site
"""

CORRECTION_AUDIT = f"""
SELECT {KEY}, loaded_at,
       CASE WHEN qty IS NULL THEN 'orphan' WHEN discrepancy IS NULL THEN 'no_book'
            WHEN discrepancy = 0 THEN 'balanced' ELSE 'still_off' END AS finding,
       qty AS counted_qty, discrepancy
FROM stored_corrections LEFT JOIN ({ASSESSED_COUNTS}) USING ({KEY})
"""

OPERATOR_SCORECARD = f"""
SELECT operator, count(*) AS count_rows, count(DISTINCT sku) AS skus,
       count(DISTINCT count_date) AS active_days, count(discrepancy) AS compared_rows,
       count(*) FILTER (discrepancy != 0) AS off_rows,
       count(*) FILTER (corrected) AS corrected_rows,
       count(*) FILTER (discrepancy != 0) / nullif(count(discrepancy), 0) AS off_rate
FROM ({ASSESSED_COUNTS}) GROUP BY operator
"""

# The counting itself.

DOUBLE_COUNTED_PLACES = """
SELECT sku, site, location, section, count(*) AS operators, CAST(sum(qty) AS BIGINT) AS total_qty,
       first(operator ORDER BY counted_at DESC, operator) AS latest_operator,
       first(qty ORDER BY counted_at DESC, operator) AS latest_qty,
       CAST(sum(qty) - first(qty ORDER BY counted_at DESC, operator) AS BIGINT) AS excess_qty,
       count(DISTINCT qty) = 1 AS agree
FROM stored_counts GROUP BY sku, site, location, section HAVING count(*) > 1
"""

RECOUNT_HISTORY = f"""
SELECT {KEY}, CAST(row_number() OVER history AS INTEGER) AS version_no, counted_at, modified_at,
       qty, qty - lag(qty) OVER history AS qty_change,
       date_diff('second', lag(counted_at) OVER history, counted_at) AS seconds_since
FROM (SELECT DISTINCT {KEY}, counted_at, modified_at, qty FROM ({VALID_COUNTS}))
WINDOW history AS (PARTITION BY {KEY} ORDER BY counted_at, modified_at, qty)
QUALIFY count(*) OVER (PARTITION BY {KEY}) > 1
"""

COUNT_OUTLIERS = f"""
WITH centres AS (
    SELECT sku, median(CAST(qty AS DOUBLE)) AS median_qty
    FROM stored_counts GROUP BY sku HAVING count(*) >= 5
),
norms AS (
    SELECT sku, median_qty, median(abs(qty - median_qty)) AS spread
    FROM stored_counts JOIN centres USING (sku) GROUP BY sku, median_qty
)
SELECT {KEY}, qty, median_qty, spread, (qty - median_qty) / greatest(spread, 1) AS score
FROM stored_counts JOIN norms USING (sku)
WHERE abs(score) > 10
"""

BOOK_ADJUSTMENTS = f"""
WITH outlying AS (
    SELECT DISTINCT sku, {DEPOT_OF_SITE} AS depot, true AS has_outlier FROM ({COUNT_OUTLIERS})
),
doubled AS (
    SELECT DISTINCT sku, {DEPOT_OF_SITE} AS depot, true AS has_double FROM ({DOUBLE_COUNTED_PLACES})
)
SELECT sku, depot, count_date, counted_qty - c.book_qty AS adjustment, snapshot_date,
       qty AS book_qty, counted_qty + (qty - c.book_qty) AS adjusted_qty,
       CASE WHEN has_outlier OR abs(adjustment) > 100 * greatest(abs(c.book_qty), 10) THEN 'outlier'
            WHEN has_double THEN 'double_count'
            WHEN adjusted_qty < 0 THEN 'negative_stock' END AS hold_reason
FROM ({COMPARED_DEPOTS}) c JOIN stored_snapshots USING (sku, depot)
LEFT JOIN outlying USING (sku, depot) LEFT JOIN doubled USING (sku, depot)
WHERE discrepancy != 0
QUALIFY row_number() OVER (PARTITION BY sku, depot ORDER BY snapshot_date DESC) = 1
"""

COUNTING_SESSIONS = """
WITH counted AS (
    SELECT DISTINCT * FROM src_counts WHERE user_id IS NOT NULL AND counted_at IS NOT NULL
),
paused AS (
    SELECT *, epoch_us(counted_at) - lag(epoch_us(counted_at)) OVER (
                  PARTITION BY user_id ORDER BY counted_at) > 1800 * 1e6 AS after_break
    FROM counted
),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (
                  PARTITION BY user_id ORDER BY counted_at) AS session_no
    FROM paused
)
SELECT user_id, min(counted_at) AS started_at, max(counted_at) AS ended_at, count(*) AS count_rows,
       count(DISTINCT product_id) AS products, CAST(coalesce(sum(qty), 0) AS BIGINT) AS counted_qty
FROM numbered GROUP BY user_id, session_no
"""

# The exact figures that approx_count_reach estimates.
EXACT_COUNT_REACH = """
SELECT site_id, count_date, count(*) AS submitted_rows, count(DISTINCT product_id) AS products,
       count(DISTINCT (location, section)) FILTER (location IS NOT NULL AND section IS NOT NULL)
           AS places
FROM (SELECT *, CAST(counted_at AS DATE) AS count_date FROM src_counts)
WHERE site_id IS NOT NULL AND counted_at IS NOT NULL
GROUP BY GROUPING SETS ((site_id, count_date), (site_id))
"""

FREQUENT_PRODUCTS = f"""
SELECT product_id, sku, count(*) AS submitted_rows
FROM ({ENRICHED_COUNTS}) WHERE product_id IS NOT NULL
GROUP BY product_id, sku
HAVING count(*) * 500 >= (SELECT count(product_id) FROM src_counts)
"""

# Product codes.

MISSING_PRODUCTS = """
WITH entries AS (SELECT *, coalesce(code, legacy_code) AS own FROM src_products)
SELECT *,
       CASE WHEN sku IN (SELECT own FROM entries WHERE description IS NOT NULL) THEN 'fetchable'
            WHEN sku IN (SELECT own FROM entries) THEN 'no_description'
            WHEN sku IN (SELECT legacy_code FROM entries) THEN 'recoded'
            ELSE 'not_in_catalogue' END AS outlook
FROM (SELECT sku, count(*) AS count_rows, CAST(sum(qty) AS BIGINT) AS counted_qty
      FROM stored_counts ANTI JOIN stored_products USING (sku) GROUP BY sku)
"""

AMBIGUOUS_CODES = """
WITH carriers AS (
    SELECT id, code AS carried FROM src_products UNION SELECT id, legacy_code FROM src_products
)
SELECT carried AS code, count(*) AS entries, count(*) FILTER (p.code = carried) AS as_current,
       count(*) FILTER (p.legacy_code = carried) AS as_legacy,
       count(DISTINCT description) AS descriptions, min(id) AS lowest_id,
       (SELECT count(*) FROM stored_counts WHERE sku = carried) AS count_rows
FROM carriers JOIN src_products p USING (id)
WHERE carried IS NOT NULL
GROUP BY carried HAVING count(*) > 1
"""

# DuckDB's levenshtein counts bytes, so the single edits are spelled out by code point.
SUGGEST_SKU_MATCHES = """
WITH forms AS (
    SELECT sku, bool_or(counted) AS counted,
           translate(ltrim(trim(sku, ' '), '0'), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS form
    FROM (SELECT sku, true AS counted FROM stored_counts
          UNION SELECT sku, false FROM stored_snapshots)
    GROUP BY sku HAVING count(*) = 1
),
cuts AS (
    SELECT sku, counted, form, substring(form, 1, i - 1) AS head, substring(form, i + 1) AS tail
    FROM (SELECT *, unnest(range(1, length(form) + 1)) AS i FROM forms)
)
SELECT DISTINCT a.sku AS counted_sku, b.sku AS book_sku,
       CAST(a.form != b.form AS INTEGER) AS distance
FROM cuts a JOIN cuts b
  ON (a.head = b.head AND a.tail = b.tail) OR a.head || a.tail = b.form OR b.head || b.tail = a.form
WHERE a.counted AND NOT b.counted
"""

CURRENT_CODES = """
WITH RECURSIVE links AS (
    SELECT legacy_code AS old_code, arg_min(code, id) AS new_code
    FROM src_products WHERE code != legacy_code GROUP BY legacy_code
),
reached AS (
    SELECT old_code, new_code FROM links
    UNION
    SELECT r.old_code, l.new_code FROM reached r JOIN links l ON l.old_code = r.new_code
),
ends AS (
    SELECT old_code, count(*) AS visited,
           max(new_code) FILTER (new_code NOT IN (SELECT old_code FROM links)) AS current_code
    FROM reached GROUP BY old_code
)
SELECT old_code, current_code, CAST(if(current_code IS NULL, NULL, visited) AS INTEGER) AS hops,
       current_code IS NULL AS in_loop
FROM ends
"""

RECONCILE_CODE_FAMILIES = f"""
WITH RECURSIVE links AS (
    SELECT unnest([code, legacy_code]) AS a, unnest([legacy_code, code]) AS b
    FROM src_products WHERE code IS NOT NULL AND legacy_code IS NOT NULL
),
reached AS (
    SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
),
families AS (SELECT a AS sku, min(b) AS least_code, count(*) AS codes FROM reached GROUP BY a),
counted AS (
    SELECT coalesce(least_code, sku) AS family, {DEPOT_OF_SITE} AS depot,
           coalesce(max(codes), 1) AS family_size, CAST(sum(qty) AS BIGINT) AS counted_qty,
           CAST(max(counted_at) AS DATE) AS count_date
    FROM stored_counts LEFT JOIN families USING (sku) GROUP BY 1, 2
),
booked AS (
    SELECT coalesce(least_code, sku) AS family, depot, snapshot_date AS count_date,
           CAST(sum(qty) AS BIGINT) AS book_qty
    FROM stored_snapshots LEFT JOIN families USING (sku) GROUP BY 1, 2, 3
)
SELECT *, book_qty - counted_qty AS discrepancy
FROM counted LEFT JOIN booked USING (family, depot, count_date)
"""

# The report of every day on which anything was counted or corrected, and its runs of open days.
REPORT_HISTORY = f"""
WITH assessed AS (
    SELECT c.*, if(corrected, coalesce(m.loaded_at::DATE, '-infinity'), NULL) AS corrected_on
    FROM ({ASSESSED_COUNTS}) c LEFT JOIN stored_corrections m USING ({KEY})
),
events AS (
    SELECT sku, site, count_date AS day, qty FROM assessed
    UNION ALL
    SELECT sku, site, corrected_on, 0 FROM assessed WHERE corrected
),
totals AS (
    SELECT sku, site, day, sum(sum(qty)) OVER (PARTITION BY sku, site ORDER BY day) AS so_far
    FROM events GROUP BY sku, site, day
),
daily AS (
    SELECT {KEY}, day, corrected_on, CAST(book_qty - so_far AS BIGINT) AS off_by,
           off_by IS DISTINCT FROM 0 AND coalesce(day < corrected_on, true) AS listed
    FROM assessed JOIN totals USING (sku, site) WHERE day >= count_date
),
turns AS (
    SELECT * FROM daily
    QUALIFY listed != lag(listed, 1, false) OVER (PARTITION BY {KEY} ORDER BY day)
)
SELECT {KEY}, day AS opened_on, closed_on, off_by AS opening_discrepancy,
       CASE WHEN closed_on IS NULL THEN 'open'
            WHEN closed_on = corrected_on THEN 'corrected' ELSE 'balanced' END AS outcome
FROM (SELECT *, lead(day) OVER (PARTITION BY {KEY} ORDER BY day) AS closed_on FROM turns)
WHERE listed
"""
