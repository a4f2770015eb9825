"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is an independent, plain-SQL statement of one job's result over
the raw tables registered as views under their own names (``stock_export``,
``warehouse_master``, ...). The test suite runs them in DuckDB and compares
with the Spark jobs. They are deliberately written as straightforward SQL
(no shared code with the Spark implementation) so that they check it.
"""

from __future__ import annotations

# Python's str.strip() white space, as a DuckDB expression.
_WS = ("chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||"
       "chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||"
       "chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||"
       "chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)")


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _qty(x: str) -> str:
    s = _strip(x)
    return (f"(CASE WHEN regexp_full_match({s}, '-?[0-9]+(\\.[0-9]+)?') THEN "
            f"coalesce(TRY_CAST(regexp_extract({s}, '^(-?[0-9]+)', 1) AS BIGINT), 0) ELSE 0 END)")


def _norm(x: str) -> str:
    return f"regexp_replace(lower(coalesce({x}, 'nan')), '[^a-z0-9]', '', 'g')"


INV = f"""inv AS (
  SELECT source_row, store, sku, {_norm('sku')} AS sku_norm, title, location,
         {_qty('on_hand')} AS on_hand, {_qty('available')} AS available,
         {_qty('committed')} AS committed, {_qty('incoming')} AS incoming,
         {_qty('unavailable')} AS unavailable, exported_at, export_file,
         option1_value, option2_value, option3_value
  FROM stock_export WHERE sku IS NULL OR {_strip('sku')} <> '')"""

WH = f"""wh AS (
  SELECT source_row, sku, {_norm('sku')} AS sku_norm, wh_bin, description, brand,
         {_qty('stock_qty')} AS stock_qty
  FROM warehouse_master WHERE sku IS NOT NULL AND {_strip('sku')} <> '')"""

STORE_TOTALS = """st AS (
  SELECT sku_norm,
    arg_min(sku, (CASE store WHEN 'CC' THEN 0 WHEN 'RR' THEN 1 ELSE 2 END, source_row))
      FILTER (WHERE sku IS NOT NULL) AS sku,
    arg_min(title, (CASE store WHEN 'CC' THEN 0 WHEN 'RR' THEN 1 ELSE 2 END, source_row))
      FILTER (WHERE title IS NOT NULL) AS title,
    CAST(coalesce(sum(on_hand) FILTER (WHERE store = 'CC'), 0) AS BIGINT) AS cc_total,
    CAST(coalesce(sum(on_hand) FILTER (WHERE store = 'RR'), 0) AS BIGINT) AS rr_total,
    CAST(coalesce(sum(on_hand) FILTER (WHERE store = 'CC' AND location = 'Online'), 0) AS BIGINT)
      AS cc_online,
    CAST(coalesce(sum(on_hand) FILTER (WHERE store = 'RR' AND location = 'Online'), 0) AS BIGINT)
      AS rr_online
  FROM inv GROUP BY sku_norm)"""

WH_BY_SKU = """wb AS (
  SELECT sku_norm, arg_min(sku, source_row) AS wh_sku,
    arg_min(description, source_row) FILTER (WHERE description IS NOT NULL) AS wh_desc,
    arg_min(brand, source_row) FILTER (WHERE brand IS NOT NULL) AS wh_brand,
    CAST(sum(stock_qty) AS BIGINT) AS wh_stock, count(*) AS bins,
    coalesce(string_agg(DISTINCT wh_bin, ', ' ORDER BY wh_bin)
      FILTER (WHERE wh_bin IS NOT NULL AND wh_bin NOT IN ('', 'nan')), '') AS wh_location,
    count(DISTINCT wh_bin) FILTER (WHERE wh_bin IS NOT NULL AND wh_bin NOT IN ('', 'nan'))
      AS n_bins
  FROM wh GROUP BY sku_norm)"""

# Per sku_norm facts for the dashboard reconciliation.
FACTS = f"""per_loc AS (
  SELECT sku_norm, location, sum(on_hand) AS q FROM inv WHERE location IS NOT NULL
  GROUP BY sku_norm, location),
 sf AS (
  SELECT sku_norm,
    CAST(coalesce(sum(on_hand) FILTER (WHERE location = 'Online'), 0) AS BIGINT) AS online,
    bool_or(location = 'Online') AS has_online_row,
    bool_or(store = 'CC') AS in_cc, bool_or(store = 'RR') AS in_rr,
    CAST(coalesce(sum(on_hand) FILTER (WHERE location IS NOT NULL AND location <> 'Online'), 0)
      AS BIGINT) AS other_total,
    CAST(coalesce(sum(on_hand) FILTER (WHERE location IS NOT NULL), 0) AS BIGINT) AS all_total
  FROM inv GROUP BY sku_norm),
 held AS (SELECT sku_norm, bool_or(q > 0) AS held_elsewhere FROM per_loc
  WHERE location <> 'Online' GROUP BY sku_norm),
 facts AS (
  SELECT coalesce(sf.sku_norm, wb.sku_norm) AS sku_norm,
    coalesce(wb.wh_stock, 0) AS wh_stock, coalesce(sf.online, 0) AS online,
    wb.sku_norm IS NOT NULL AS in_wh, sf.sku_norm IS NOT NULL AS in_store,
    coalesce(sf.has_online_row, false) AS has_online_row,
    coalesce(sf.other_total, 0) AS other_total, coalesce(sf.all_total, 0) AS all_total,
    coalesce(h.held_elsewhere, false) AS held_elsewhere,
    CASE WHEN sf.in_cc AND sf.in_rr THEN 'CC + RR' WHEN sf.in_cc THEN 'CC 🚴'
         WHEN sf.in_rr THEN 'RR 🏃' ELSE '—' END AS store,
    wb.wh_sku, wb.wh_desc, wb.wh_brand, coalesce(wb.wh_location, '') AS wh_location,
    st.sku AS shopify_sku, st.title, coalesce(st.cc_online, 0) AS cc_online,
    coalesce(st.rr_online, 0) AS rr_online
  FROM sf FULL JOIN wb ON sf.sku_norm = wb.sku_norm
  LEFT JOIN held h ON h.sku_norm = coalesce(sf.sku_norm, wb.sku_norm)
  LEFT JOIN st ON st.sku_norm = coalesce(sf.sku_norm, wb.sku_norm)),
 cls AS (
  SELECT *, CASE WHEN in_wh AND has_online_row THEN 'matched'
    WHEN in_wh AND NOT in_store AND wh_stock > 0 THEN 'wh_only'
    WHEN NOT in_wh AND online > 0 THEN 'store_only'
    WHEN in_wh AND in_store THEN 'listed_not_online' ELSE 'none' END AS class
  FROM facts)"""

_BASE = f"WITH {INV},\n {WH},\n {STORE_TOTALS},\n {WH_BY_SKU},\n {FACTS}"

STORE_TOTALS_BY_SKU_SQL = f"""WITH {INV}, {STORE_TOTALS}
SELECT sku_norm, sku, title, cc_total, rr_total, cc_total + rr_total AS total,
       cc_online, rr_online, cc_online + rr_online AS online FROM st"""

WAREHOUSE_BY_SKU_SQL = f"""WITH {WH}, {WH_BY_SKU}
SELECT sku_norm, wh_sku, wh_desc, wh_brand, wh_stock, bins FROM wb"""

WH_BINS_BY_SKU_SQL = f"""WITH {WH}, {WH_BY_SKU}
SELECT sku_norm, wh_location, n_bins FROM wb"""

ONLINE_STOCK_BY_SKU_SQL = f"""WITH {INV}
SELECT sku_norm,
  CAST(coalesce(sum(on_hand) FILTER (WHERE store = 'CC'), 0) AS BIGINT) AS cc_online,
  CAST(coalesce(sum(on_hand) FILTER (WHERE store = 'RR'), 0) AS BIGINT) AS rr_online,
  CAST(coalesce(sum(on_hand) FILTER (WHERE store = 'CC'), 0)
     + coalesce(sum(on_hand) FILTER (WHERE store = 'RR'), 0) AS BIGINT) AS online
FROM inv WHERE location = 'Online' GROUP BY sku_norm"""

STORE_MEMBERSHIP_LABEL_SQL = f"""WITH {INV}
SELECT sku_norm, bool_or(store = 'CC') AS in_cc, bool_or(store = 'RR') AS in_rr,
  CASE WHEN bool_or(store = 'CC') AND bool_or(store = 'RR') THEN 'CC + RR'
       WHEN bool_or(store = 'CC') THEN 'CC 🚴' ELSE 'RR 🏃' END AS store
FROM inv GROUP BY sku_norm"""

RECONCILE_STORES_TO_WAREHOUSE_SQL = f"""{_BASE}
SELECT sku_norm, wh_stock, online, in_wh, in_store, has_online_row, class,
  CASE WHEN class = 'matched' THEN wh_stock - online END AS delta FROM cls"""

ACCURACY_KPIS_SQL = f"""{_BASE},
 k AS (SELECT
  count_if(class = 'matched') AS matched,
  count_if(class = 'matched' AND wh_stock = online) AS exact,
  count_if(class = 'matched' AND wh_stock > online) AS wh_higher,
  count_if(class = 'matched' AND wh_stock < online) AS wh_lower,
  CAST(coalesce(sum(online) FILTER (WHERE online > 0), 0) AS BIGINT) AS online_units,
  CAST(coalesce(sum(wh_stock) FILTER (WHERE wh_stock > 0), 0) AS BIGINT) AS wh_units,
  count_if(class = 'wh_only') AS wh_only, count_if(class = 'store_only') AS store_only,
  count_if(class = 'matched' AND wh_stock <> online AND held_elsewhere) AS misassigned,
  count_if(class = 'matched' AND wh_stock > online AND NOT held_elsewhere) AS pure_higher,
  count_if(class = 'matched' AND wh_stock < online AND NOT held_elsewhere) AS pure_lower,
  count_if(class = 'wh_only' AND held_elsewhere) AS wh_only_misassigned
 FROM cls)
SELECT matched, exact, wh_higher, wh_lower,
  CASE WHEN matched = 0 THEN 0.0 ELSE round_even(100.0 * exact / matched, 1) END AS match_pct,
  CASE WHEN matched > 0 AND round_even(100.0 * exact / matched, 1) >= 80 THEN 'green'
       WHEN matched > 0 AND round_even(100.0 * exact / matched, 1) >= 50 THEN 'amber'
       ELSE 'red' END AS band,
  online_units, wh_units, wh_only, store_only, misassigned, pure_higher, pure_lower,
  wh_only_misassigned FROM k"""

PURE_DISCREPANCY_SQL = f"""{_BASE}
SELECT sku_norm, wh_stock, online, wh_stock - online AS delta,
  CASE WHEN wh_stock > online THEN 'higher' ELSE 'lower' END AS direction
FROM cls WHERE class = 'matched' AND wh_stock <> online AND other_total <= 0"""

DISCREPANCY_REPORT_SQL = f"""{_BASE}
SELECT sku_norm, shopify_sku, title, wh_sku, wh_brand AS brand, store, wh_location,
  wh_stock, online, cc_online, rr_online, wh_stock - online AS delta,
  CASE WHEN wh_stock - online > 0
       THEN '▲ Add +' || format('{{:,}}', wh_stock - online) || ' in Shopify Online'
       ELSE '▼ Remove ' || format('{{:,}}', online - wh_stock) || ' from Shopify Online' END
    AS action
FROM cls WHERE class = 'matched' AND wh_stock <> online AND other_total <= 0"""

WH_ONLY_REPORT_SQL = f"""{_BASE}
SELECT sku_norm, wh_sku, wh_brand AS brand, wh_desc AS description, wh_location, wh_stock,
  '▲ Add to Shopify Online' AS action FROM cls WHERE class = 'wh_only'"""

STORE_ONLY_REPORT_SQL = f"""{_BASE}
SELECT sku_norm, shopify_sku, title, store, online, cc_online, rr_online,
  '🔍 Verify / Remove from Shopify' AS action FROM cls WHERE class = 'store_only'"""

_XREF = f"""WITH {INV}, {WH}, {STORE_TOTALS}, {WH_BY_SKU},
 x AS (SELECT coalesce(st.sku_norm, wb.sku_norm) AS sku_norm, st.sku AS shopify_sku,
   st.title AS shopify_title, wb.wh_sku, wb.wh_brand, wb.wh_desc,
   coalesce(st.cc_total, 0) AS cc_total, coalesce(st.rr_total, 0) AS rr_total,
   coalesce(st.cc_online, 0) AS cc_online, coalesce(st.rr_online, 0) AS rr_online,
   coalesce(wb.wh_stock, 0) AS wh_stock, wb.sku_norm IS NOT NULL AS in_wh,
   st.sku_norm IS NOT NULL AND coalesce(st.cc_total, 0) + coalesce(st.rr_total, 0) > 0 AS valued
  FROM st FULL JOIN wb ON st.sku_norm = wb.sku_norm)"""

CROSS_REFERENCE_MATCHED_SQL = f"""{_XREF}
SELECT sku_norm, shopify_sku, shopify_title, wh_sku, wh_brand, wh_desc, cc_total, rr_total,
  cc_total + rr_total AS shopify_on_hand, cc_online, rr_online,
  cc_online + rr_online AS shopify_online, wh_stock,
  wh_stock - (cc_online + rr_online) AS delta,
  CASE WHEN wh_stock = cc_online + rr_online THEN '✅ Match'
       WHEN wh_stock > cc_online + rr_online THEN '⬆ WH > Shopify'
       ELSE '⬇ WH < Shopify' END AS delta_status
FROM x WHERE valued AND in_wh"""

CROSS_REFERENCE_STORE_ONLY_SQL = f"""{_XREF}
SELECT sku_norm, shopify_sku, shopify_title, cc_total, rr_total,
  cc_total + rr_total AS shopify_on_hand FROM x WHERE valued AND NOT in_wh"""

CROSS_REFERENCE_WH_ONLY_SQL = f"""{_XREF}
SELECT sku_norm, wh_sku, wh_brand, wh_desc, wh_stock FROM x
WHERE in_wh AND wh_stock > 0 AND NOT valued"""

CROSS_REFERENCE_SUMMARY_SQL = f"""{_XREF}
SELECT count_if(cc_total > 0) AS shopify_cc_skus_valued,
  count_if(rr_total > 0) AS shopify_rr_skus_valued, count_if(valued) AS shopify_total_valued,
  CAST(coalesce(sum(cc_total + rr_total) FILTER (WHERE valued), 0) AS BIGINT)
    AS shopify_total_units,
  CAST(coalesce(sum(cc_online + rr_online) FILTER (WHERE valued), 0) AS BIGINT)
    AS shopify_online_units,
  count_if(in_wh) AS wh_total_skus, count_if(in_wh AND wh_stock > 0) AS wh_skus_with_stock,
  CAST(coalesce(sum(wh_stock) FILTER (WHERE in_wh), 0) AS BIGINT) AS wh_total_units,
  count_if(valued AND in_wh) AS matched_skus, count_if(valued AND NOT in_wh) AS shopify_only_skus,
  count_if(in_wh AND wh_stock > 0 AND NOT valued) AS wh_only_skus,
  count_if(valued AND in_wh AND wh_stock = cc_online + rr_online) AS delta_exact,
  count_if(valued AND in_wh AND wh_stock > cc_online + rr_online) AS delta_wh_higher,
  count_if(valued AND in_wh AND wh_stock < cc_online + rr_online) AS delta_wh_lower
FROM x"""

SKU_ERRORS_SQL = f"""{_BASE},
 w AS (SELECT sku_norm AS w FROM cls WHERE class = 'wh_only'),
 s AS (SELECT sku_norm AS s FROM cls WHERE class = 'store_only'),
 cand AS (
  SELECT w, s, 1 AS rule, 0 AS rk, upper(left(w, 1)) AS p FROM w JOIN s
    ON left(w, 1) IN ('m', 'w', 'u', 'k') AND substr(w, 2) = s
  UNION ALL
  SELECT w, s, 2, pp.rk, upper(pp.p) FROM w
    CROSS JOIN (VALUES ('m', 0), ('w', 1), ('u', 2), ('k', 3)) pp(p, rk)
    JOIN s ON s = pp.p || w
  UNION ALL
  SELECT w, s, 3, 0, NULL FROM w JOIN s ON regexp_replace(w, '^0+', '') = s
    AND regexp_replace(w, '^0+', '') <> '' AND regexp_replace(w, '^0+', '') <> w
  UNION ALL
  SELECT w, s, 4, 0, NULL FROM w JOIN s ON s = '0' || w
  UNION ALL
  SELECT w, s, 5, 0, NULL FROM w JOIN s ON length(w) >= 5 AND s <> w
    AND (contains(s, w) OR contains(w, s))),
 best AS (SELECT w, arg_min(s, (rule, rk, s)) AS s, arg_min(rule, (rule, rk, s)) AS rule,
   arg_min(p, (rule, rk, s)) AS p FROM cand GROUP BY w),
 locs AS (SELECT sku_norm,
   CAST(coalesce(sum(on_hand) FILTER (WHERE location = 'Online'), 0) AS BIGINT) AS online,
   CAST(coalesce(sum(on_hand) FILTER (WHERE location = 'In Store'), 0) AS BIGINT) AS in_store,
   CAST(coalesce(sum(on_hand) FILTER (WHERE location = 'Reserve Instore'), 0) AS BIGINT)
     AS reserve_instore,
   CAST(coalesce(sum(on_hand) FILTER (WHERE location = 'Reserve Warehouse'), 0) AS BIGINT)
     AS reserve_warehouse,
   CAST(coalesce(sum(on_hand) FILTER (WHERE location = 'SLG'), 0) AS BIGINT) AS slg,
   CAST(coalesce(sum(on_hand) FILTER (WHERE location = 'SLG Hong Kong'), 0) AS BIGINT)
     AS slg_hong_kong
   FROM inv GROUP BY sku_norm)
SELECT b.w AS wh_sku_norm, b.s AS shopify_sku_norm, cw.wh_sku, cs.shopify_sku,
  cs.title AS shopify_title, cw.wh_desc AS wh_description, cw.wh_location,
  l.online, l.in_store, l.reserve_instore, l.reserve_warehouse, l.slg, l.slg_hong_kong,
  cw.wh_stock, cs.all_total AS shopify_on_hand, cw.wh_stock - cs.all_total AS qty_delta,
  CASE b.rule WHEN 1 THEN 'Gender prefix (' || b.p || ' stripped)'
    WHEN 2 THEN 'Gender prefix (' || b.p || ' added)'
    WHEN 3 THEN 'Leading zero (WH extra)' WHEN 4 THEN 'Leading zero (Shopify extra)'
    ELSE 'Substring' END AS match_type
FROM best b JOIN cls cw ON cw.sku_norm = b.w JOIN cls cs ON cs.sku_norm = b.s
JOIN locs l ON l.sku_norm = b.s"""

SKU_ERROR_COUNTS_SQL = f"""WITH e AS ({SKU_ERRORS_SQL})
SELECT match_type, count(*) AS n FROM e GROUP BY match_type"""

LOCATION_STATS_SQL = f"""WITH {INV},
 g AS (SELECT location, CAST(sum(on_hand) AS BIGINT) AS on_hand,
   CAST(sum(available) AS BIGINT) AS available, CAST(sum(committed) AS BIGINT) AS committed,
   CAST(sum(incoming) AS BIGINT) AS incoming FROM inv WHERE location IS NOT NULL
   GROUP BY location),
 t AS (SELECT CAST(sum(on_hand) AS BIGINT) AS grand FROM g)
SELECT location, on_hand, available, committed, incoming,
  100.0 * on_hand / nullif(grand, 0) AS pct_total, 100.0 * available / on_hand AS pct_available,
  100.0 * committed / on_hand AS pct_committed, grand
FROM g, t WHERE on_hand > 0"""

STORE_STATS_SQL = f"""WITH {INV},
 p AS (SELECT store, sku, sum(on_hand) AS q FROM inv GROUP BY store, sku)
SELECT s.store, c.skus, c.stockouts, s.on_hand, s.available, s.committed FROM
 (SELECT store, CAST(sum(on_hand) AS BIGINT) AS on_hand, CAST(sum(available) AS BIGINT)
   AS available, CAST(sum(committed) AS BIGINT) AS committed FROM inv GROUP BY store) s
 JOIN (SELECT store, count_if(sku IS NOT NULL AND q > 0) AS skus,
   count_if(sku IS NOT NULL AND q = 0) AS stockouts FROM p GROUP BY store) c
 ON s.store = c.store"""

STORE_SPLIT_BY_LOCATION_SQL = f"""WITH {INV},
 g AS (SELECT location, sum(on_hand) AS q,
   CAST(coalesce(sum(on_hand) FILTER (WHERE store = 'CC'), 0) AS BIGINT) AS cc_units,
   CAST(coalesce(sum(on_hand) FILTER (WHERE store = 'RR'), 0) AS BIGINT) AS rr_units
   FROM inv WHERE location IS NOT NULL GROUP BY location)
SELECT location, cc_units, rr_units,
  CAST(CASE WHEN cc_units + rr_units = 0 THEN 0
       ELSE round_even(100.0 * cc_units / (cc_units + rr_units), 0) END AS BIGINT) AS cc_pct
FROM g WHERE q > 0"""

PRODUCT_ROLLUP_SQL = f"""WITH {INV},
 g AS (SELECT title, count(DISTINCT sku) AS variants, CAST(sum(on_hand) AS BIGINT) AS on_hand,
   CAST(sum(available) AS BIGINT) AS available, CAST(sum(committed) AS BIGINT) AS committed,
   CAST(sum(incoming) AS BIGINT) AS incoming FROM inv WHERE title IS NOT NULL GROUP BY title),
 t AS (SELECT sum(on_hand) AS loc_total FROM g)
SELECT title, variants, on_hand, available, committed, incoming,
  round_even(100.0 * on_hand / nullif(loc_total, 0), 1) AS pct_of_loc,
  round_even(100.0 * available / on_hand, 1) AS pct_available,
  round_even(100.0 * committed / on_hand, 1) AS pct_committed
FROM g, t WHERE on_hand > 0"""

PRODUCT_PAGE_TOTALS_SQL = f"""WITH {INV},
 g AS (SELECT title, sum(on_hand) AS on_hand, sum(available) AS available,
   sum(committed) AS committed FROM inv WHERE title IS NOT NULL GROUP BY title)
SELECT count(*) AS products, CAST(coalesce(sum(on_hand), 0) AS BIGINT) AS on_hand,
  CAST(coalesce(sum(available), 0) AS BIGINT) AS available,
  CAST(coalesce(sum(committed), 0) AS BIGINT) AS committed,
  count_if(on_hand > 0) AS with_stock, count_if(on_hand = 0) AS no_stock FROM g"""

LOAD_COUNTS_SQL = f"""WITH {INV}, {WH}
SELECT 'inventory' AS source, store, count(DISTINCT sku) AS skus, 0 AS orders,
  CAST(sum(on_hand) AS BIGINT) AS units FROM inv GROUP BY store
UNION ALL
SELECT 'orders', store, 0, count(DISTINCT order_id),
  CAST(sum({_qty('qty_ordered')}) AS BIGINT) FROM order_lines GROUP BY store
UNION ALL
SELECT 'warehouse', '', count(DISTINCT sku), 0, CAST(coalesce(sum(stock_qty), 0) AS BIGINT)
FROM wh"""

NORMALIZE_SKUS_SQL = """SELECT 'stock_export' AS source, sku,
  regexp_replace(lower(sku), '[^a-z0-9]', '', 'g') AS sku_norm, count(*) AS rows
FROM stock_export WHERE sku IS NOT NULL GROUP BY sku
UNION ALL SELECT 'warehouse_master', sku, regexp_replace(lower(sku), '[^a-z0-9]', '', 'g'),
  count(*) FROM warehouse_master WHERE sku IS NOT NULL GROUP BY sku
UNION ALL SELECT 'order_lines', sku, regexp_replace(lower(sku), '[^a-z0-9]', '', 'g'),
  count(*) FROM order_lines WHERE sku IS NOT NULL GROUP BY sku"""

_ORD = f"""ord AS (
  SELECT source_row, store, order_id, email,
    lower({_strip("coalesce(financial_status, '')")}) AS financial_status,
    lower({_strip("coalesce(fulfillment_status, '')")}) AS fulfillment_status,
    CASE WHEN regexp_full_match(created_at,
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}')
      THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S %z') END AS created_at,
    CASE WHEN regexp_full_match(fulfilled_at,
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}')
      THEN try_strptime(fulfilled_at, '%Y-%m-%d %H:%M:%S %z') END AS fulfilled_at,
    CASE WHEN regexp_full_match(cancelled_at,
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}')
      THEN try_strptime(cancelled_at, '%Y-%m-%d %H:%M:%S %z') END AS cancelled_at,
    item_name, coalesce({_strip('sku')}, 'nan') AS sku,
    CASE WHEN regexp_full_match({_strip('qty_ordered')}, '-?[0-9]+(\\.[0-9]+)?')
      THEN CAST({_strip('qty_ordered')} AS DOUBLE) ELSE 0.0 END AS qty_ordered,
    CASE WHEN regexp_full_match({_strip('total')}, '-?[0-9]+(\\.[0-9]+)?')
      THEN CAST({_strip('total')} AS DOUBLE) ELSE 0.0 END AS total
  FROM order_lines)"""

ORDER_HEADERS_FIRST_SQL = f"""WITH {_ORD}
SELECT order_id, arg_min(store, source_row) AS store, min(source_row) AS source_row,
  arg_min(email, source_row) AS email, arg_min(financial_status, source_row) AS financial_status,
  arg_min(fulfillment_status, source_row) AS fulfillment_status,
  arg_min(created_at, source_row) AS created_at, arg_min(fulfilled_at, source_row) AS fulfilled_at,
  arg_min(cancelled_at, source_row) AS cancelled_at, arg_min(total, source_row) AS total
FROM ord GROUP BY order_id"""

ORDERS_SUMMARY_SQL = f"""WITH h AS ({ORDER_HEADERS_FIRST_SQL}),
 p AS (SELECT (epoch_us(fulfilled_at) - epoch_us(created_at)) / 3.6e9 AS hrs FROM h
   WHERE fulfillment_status = 'fulfilled' AND created_at IS NOT NULL
   AND fulfilled_at IS NOT NULL AND epoch_us(fulfilled_at) > epoch_us(created_at))
SELECT count(*) AS total_orders, count_if(fulfillment_status = 'fulfilled') AS fulfilled,
  count_if(fulfillment_status = 'unfulfilled') AS unfulfilled,
  count_if(fulfillment_status = 'partial') AS partial,
  count_if(financial_status = 'pending') AS pending_payment,
  count_if(financial_status IN ('refunded', 'partially_refunded')) AS refunded,
  count_if(cancelled_at IS NOT NULL) AS cancelled,
  (SELECT coalesce(round_even(avg(hrs), 1), 0.0) FROM p) AS avg_processing_hrs,
  (SELECT coalesce(round_even(min(hrs), 1), 0.0) FROM p) AS min_processing_hrs,
  (SELECT coalesce(round_even(max(hrs), 1), 0.0) FROM p) AS max_processing_hrs
FROM h"""

FULFILLABILITY_SQL = f"""WITH {_ORD}, {INV},
 s AS (SELECT sku, CAST(sum(available) AS BIGINT) AS a, CAST(sum(incoming) AS BIGINT) AS i
   FROM inv WHERE sku IS NOT NULL GROUP BY sku)
SELECT o.source_row, o.order_id, o.sku, o.item_name, o.qty_ordered, o.financial_status,
  coalesce(s.a, 0) AS available_stock, coalesce(s.i, 0) AS incoming_stock,
  coalesce(s.a, 0) + coalesce(s.i, 0) AS effective_stock,
  coalesce(s.a, 0) + coalesce(s.i, 0) >= o.qty_ordered AS can_fulfill,
  CAST(trunc(greatest(0.0, o.qty_ordered - (coalesce(s.a, 0) + coalesce(s.i, 0)))) AS BIGINT)
    AS gap
FROM ord o LEFT JOIN s ON s.sku = o.sku
WHERE o.fulfillment_status IN ('unfulfilled', 'partial', '') AND o.sku NOT IN ('', 'nan')"""

PO_HEADER_TOTALS_SQL = """SELECT po_id, status, CAST(len(lines) AS BIGINT) AS lines,
  CAST(coalesce(list_sum(list_transform(lines, lambda x: coalesce(x.qty, 0))), 0) AS BIGINT) AS units,
  CAST(coalesce(list_sum(list_transform(lines, lambda x: coalesce(x.received, 0))), 0) AS BIGINT)
    AS received_units,
  CAST(len(list_distinct(list_filter(list_transform(lines, lambda x: upper(trim(x.sku, """ + _WS + """))),
    lambda k: k IS NOT NULL))) AS BIGINT) AS distinct_skus
FROM purchase_orders"""

PO_RECEIPT_STATUS_SQL = """WITH l AS (
  SELECT po_id, u.x.qty AS qty, coalesce(u.x.received, 0) AS rec
  FROM purchase_orders, LATERAL (SELECT unnest(lines) AS x) u
  WHERE status IN ('Arrived', 'Completed')),
 p AS (SELECT po_id FROM purchase_orders WHERE status IN ('Arrived', 'Completed')),
 a AS (SELECT po_id, count_if(rec > qty) AS over_lines, count_if(rec < qty) AS under_lines,
   CAST(sum(qty) AS BIGINT) AS units_ordered, CAST(sum(rec) AS BIGINT) AS units_received
   FROM l GROUP BY po_id)
SELECT p.po_id, CASE WHEN coalesce(over_lines, 0) > 0 THEN 'Discrepancia'
  WHEN coalesce(under_lines, 0) > 0 THEN 'Parcial' ELSE 'Recibido' END AS receipt_status,
  coalesce(over_lines, 0) AS over_lines, coalesce(under_lines, 0) AS under_lines,
  coalesce(units_ordered, 0) AS units_ordered, coalesce(units_received, 0) AS units_received
FROM p LEFT JOIN a ON a.po_id = p.po_id"""

PO_WAITING_ORDERS_SQL = f"""WITH {_ORD},
 o AS (SELECT *, upper({_strip('sku')}) AS k FROM ord
   WHERE fulfillment_status IN ('unfulfilled', 'partial', '')
   AND {_strip('sku')} NOT IN ('', 'nan', 'None')),
 c AS (SELECT k, count(*) AS waiting FROM o GROUP BY k),
 pk AS (SELECT DISTINCT po_id, upper(trim(u.x.sku, {_WS})) AS k
   FROM purchase_orders, LATERAL (SELECT unnest(lines) AS x) u WHERE u.x.sku IS NOT NULL)
SELECT pk.po_id, pk.k AS sku, o.source_row, o.order_id, left(o.item_name, 50) AS item,
  CAST(trunc(o.qty_ordered) AS BIGINT) AS qty, c.waiting
FROM pk JOIN o ON o.k = pk.k JOIN c ON c.k = pk.k"""

ORDER_INTAKE_SQL = """SELECT order_id,
  coalesce(order_number <> '' AND cliente <> '' AND sku <> '', false) AS accepted,
  upper(sku) AS sku_upper,
  CASE WHEN coalesce(order_number <> '' AND cliente <> '' AND sku <> '', false)
    THEN 'unfulfilled' END AS intake_status,
  CASE WHEN NOT coalesce(order_number <> '' AND cliente <> '' AND sku <> '', false)
    THEN '# Orden, Cliente y SKU son obligatorios.' END AS reason
FROM shipments"""

PENDING_SHIPMENTS_SQL = """SELECT coalesce(order_id, '—') AS order_id,
  coalesce(order_number, '—') AS order_number, coalesce(cliente, '—') AS cliente,
  coalesce(sku, '—') AS sku, coalesce(descripcion, '—') AS descripcion,
  coalesce(location, '—') AS location, qty, created_at
FROM shipments WHERE status = 'unfulfilled'"""

CONFIRM_SHIPMENTS_SQL = """WITH v AS (
  SELECT c.* FROM shipment_confirms c JOIN shipments s ON s.order_id = c.order_id
  WHERE c.tracking IS NOT NULL AND c.tracking <> '' AND s.status = 'unfulfilled'),
 w AS (SELECT order_id, arg_min(confirm_id, (confirmed_at, confirm_id)) AS confirm_id
   FROM v GROUP BY order_id),
 a AS (SELECT v.* FROM v JOIN w ON v.confirm_id = w.confirm_id)
SELECT s.order_id, CASE WHEN a.confirm_id IS NOT NULL THEN 'fulfilled' ELSE s.status END AS status,
  CASE WHEN a.confirm_id IS NOT NULL THEN a.tracking ELSE s.tracking END AS tracking,
  CASE WHEN a.confirm_id IS NOT NULL THEN a.carrier ELSE s.carrier END AS carrier,
  CASE WHEN a.confirm_id IS NOT NULL THEN a.confirmed_at ELSE s.shipped_at END AS shipped_at,
  a.confirm_id
FROM shipments s LEFT JOIN a ON a.order_id = s.order_id"""

VARIANT_BY_SKU_SQL = """WITH v AS (
  SELECT product_id, u.x.sku AS sku, u.x.inventory_item_id AS inventory_item_id,
    u.x.title AS variant_title, CAST(u.i AS INTEGER) AS variant_pos
  FROM product_feed, LATERAL (SELECT unnest(variants) AS x,
    generate_subscripts(variants, 1) AS i) u)
SELECT sku, arg_min(product_id, (product_id, variant_pos)) AS product_id,
  arg_min(variant_pos, (product_id, variant_pos)) AS variant_pos,
  arg_min(inventory_item_id, (product_id, variant_pos)) AS inventory_item_id,
  arg_min(variant_title, (product_id, variant_pos)) AS variant_title, count(*) AS listings
FROM v WHERE sku IS NOT NULL GROUP BY sku"""

_VALID_MOVES = f"""m AS (SELECT DISTINCT ON (move_id) * FROM movements ORDER BY move_id),
 known AS (SELECT DISTINCT u.x.sku AS sku FROM product_feed,
   LATERAL (SELECT unnest(variants) AS x) u WHERE u.x.sku IS NOT NULL),
 act AS (SELECT DISTINCT name FROM locations WHERE active),
 q AS (SELECT m.*, lower(move_type) AS typ,
   CASE WHEN regexp_full_match({_strip('qty')}, '[+-]?[0-9]+')
     THEN TRY_CAST({_strip('qty')} AS BIGINT) END AS qn,
   m.sku IN (SELECT sku FROM known) AS sku_ok,
   m.location IN (SELECT name FROM act) AS loc_ok,
   m.to_location IN (SELECT name FROM act) AS dest_ok FROM m),
 valid AS (SELECT * FROM q WHERE sku_ok AND typ IN ('entrada', 'salida', 'traslado', 'recepcion')
   AND loc_ok AND qn IS NOT NULL AND qn > 0
   AND (typ <> 'traslado' OR (coalesce(dest_ok, false) AND to_location <> location)))"""

LEDGER_LEVELS_SQL = f"""WITH {_VALID_MOVES},
 d AS (SELECT sku, location, CASE WHEN typ IN ('entrada', 'recepcion') THEN qn ELSE -qn END
   AS delta FROM valid
   UNION ALL SELECT sku, to_location, qn FROM valid WHERE typ = 'traslado'),
 descr AS (SELECT sku, arg_max(description, (ts, move_id)) AS description FROM valid
   WHERE description IS NOT NULL GROUP BY sku)
SELECT d.sku, d.location, CAST(sum(delta) AS BIGINT) AS on_hand, count(*) AS moves,
  any_value(descr.description) AS description
FROM d LEFT JOIN descr ON descr.sku = d.sku GROUP BY d.sku, d.location"""

RECEIVING_CHECKLIST_SQL = """SELECT po_id, CAST(u.i AS INTEGER) AS line_pos, u.x.sku AS sku,
  u.x.descr AS descr, u.x.qty AS qty_ordered, '' AS qty_received
FROM purchase_orders, LATERAL (SELECT unnest(lines) AS x, generate_subscripts(lines, 1) AS i) u
WHERE status = 'Arrived'"""

APPLY_RECEIPTS_SQL = f"""WITH r AS (
  SELECT po_id, location, created, CAST(u.i AS INTEGER) AS line_pos,
    upper(trim(u.x.sku, {_WS})) AS sku, u.x.descr AS descr, u.x.received AS received
  FROM purchase_orders, LATERAL (SELECT unnest(lines) AS x, generate_subscripts(lines, 1) AS i) u
  WHERE status IN ('Arrived', 'Completed')),
 k AS (SELECT * FROM r WHERE received IS NOT NULL AND sku <> ''),
 d AS (SELECT sku, arg_max(descr, (created, po_id, line_pos)) AS description FROM k
   WHERE descr IS NOT NULL GROUP BY sku)
SELECT k.sku, k.location, CAST(sum(received) AS BIGINT) AS received_units,
  count(*) AS receipt_lines, any_value(d.description) AS description
FROM k LEFT JOIN d ON d.sku = k.sku GROUP BY k.sku, k.location"""


INGEST_PRODUCT_VARIANTS_SQL = """SELECT product_id, title AS product_title, status,
  CAST(u.i AS INTEGER) AS variant_pos, u.x.sku AS sku, u.x.inventory_item_id AS inventory_item_id,
  u.x.title AS variant_title, u.x.barcode AS barcode
FROM product_feed, LATERAL (SELECT unnest(variants) AS x, generate_subscripts(variants, 1) AS i) u"""

INGEST_PURCHASE_ORDER_LINES_SQL = """WITH p AS (SELECT *,
  CASE WHEN regexp_full_match(eta, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(eta AS DATE) END
    AS eta_date FROM purchase_orders)
SELECT po_id, brand, supplier, location, status, eta_date, CAST(u.i AS INTEGER) AS line_pos,
  u.x.sku AS sku, u.x.descr AS descr, u.x.qty AS qty, u.x.received AS received
FROM p, LATERAL (SELECT unnest(lines) AS x, generate_subscripts(lines, 1) AS i) u
UNION ALL
SELECT po_id, brand, supplier, location, status, eta_date, NULL, NULL, NULL, NULL, NULL
FROM p WHERE lines IS NULL OR len(lines) = 0"""

PO_AUTO_ARRIVAL_SQL = """WITH p AS (SELECT *,
  CASE WHEN regexp_full_match(eta, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(eta AS DATE) END
    AS eta_date FROM purchase_orders),
 d AS (SELECT *, status = 'In Transit' AND eta_date IS NOT NULL
   AND eta_date <= DATE '2026-01-15' AS due FROM p)
SELECT po_id, CASE WHEN due THEN 'Arrived' ELSE status END AS status,
  CASE WHEN due AND arrived_at IS NULL THEN TIMESTAMPTZ '2026-01-15 12:00:00+00'
       ELSE arrived_at END AS arrived_at, eta_date, due AS changed FROM d"""

MOVEMENT_TEMPLATE_CHECKS_SQL = f"""WITH m AS (SELECT DISTINCT ON (move_id) * FROM movements
   ORDER BY move_id),
 known AS (SELECT DISTINCT u.x.sku AS sku FROM product_feed,
   LATERAL (SELECT unnest(variants) AS x) u WHERE u.x.sku IS NOT NULL),
 act AS (SELECT DISTINCT name FROM locations WHERE active),
 {INV},
 stock AS (SELECT sku, location, sum(on_hand) AS stock FROM inv
   WHERE sku IS NOT NULL AND location IS NOT NULL GROUP BY sku, location),
 q AS (SELECT m.move_id, lower(m.move_type) AS typ, m.move_type, m.location,
   CASE WHEN regexp_full_match({_strip('m.qty')}, '[+-]?[0-9]+')
     THEN TRY_CAST({_strip('m.qty')} AS BIGINT) END AS qn,
   coalesce(st.stock, 0) AS stock,
   list_filter([
     CASE WHEN m.sku NOT IN (SELECT sku FROM known) OR m.sku IS NULL
       THEN 'SKU no existe en Shopify' END,
     CASE WHEN lower(m.move_type) NOT IN ('entrada', 'salida', 'traslado', 'recepcion')
       THEN 'Tipo inválido: ' || m.move_type END,
     CASE WHEN m.location NOT IN (SELECT name FROM act)
       THEN 'Location inválida: ' || m.location END,
     CASE WHEN NOT coalesce(regexp_full_match({_strip('m.qty')}, '[+-]?[0-9]+'), false)
       THEN 'Cantidad no numérica' END,
     CASE WHEN regexp_full_match({_strip('m.qty')}, '[+-]?[0-9]+')
       AND TRY_CAST({_strip('m.qty')} AS BIGINT) <= 0 THEN 'Cantidad debe ser > 0' END
   ], lambda x: x IS NOT NULL) AS issues
  FROM m LEFT JOIN stock st ON st.sku = m.sku AND st.location = m.location)
SELECT move_id,
  CASE WHEN len(issues) > 0 THEN '❌ ' || array_to_string(issues, ' · ')
       WHEN typ = 'salida' AND stock < qn THEN '⚠️ Stock insuficiente'
       ELSE '✅ Válido' END AS status,
  array_to_string(issues, ' | ') AS errors, len(issues) = 0 AS valid FROM q"""

UNFILLED_DEMAND_WITH_PO_COVER_SQL = f"""WITH f AS ({FULFILLABILITY_SQL}),
 s AS (SELECT upper({_strip('sku')}) AS sku_key, count(*) AS short_lines,
   CAST(sum(gap) AS BIGINT) AS gap FROM f WHERE NOT can_fulfill GROUP BY 1),
 pl AS (SELECT po_id, upper(trim(u.x.sku, {_WS})) AS k, u.x.qty AS qty
   FROM purchase_orders, LATERAL (SELECT unnest(lines) AS x) u WHERE status = 'In Transit'),
 c AS (SELECT k, CAST(coalesce(sum(qty), 0) AS BIGINT) AS po_qty, count(DISTINCT po_id) AS pos
   FROM pl GROUP BY k)
SELECT s.sku_key, s.short_lines, s.gap, coalesce(c.po_qty, 0) AS po_qty,
  coalesce(c.pos, 0) AS pos, coalesce(c.po_qty, 0) >= s.gap AS covered
FROM s LEFT JOIN c ON c.k = s.sku_key"""

LEDGER_LOCATION_SHARE_SQL = f"""WITH l AS ({LEDGER_LEVELS_SQL}),
 g AS (SELECT location, CAST(sum(on_hand) AS BIGINT) AS units FROM l GROUP BY location)
SELECT location, units, 100.0 * units / greatest((SELECT sum(units) FROM g), 1) AS share
FROM g"""

LEDGER_KPIS_SQL = f"""WITH l AS ({LEDGER_LEVELS_SQL}),
 t AS (SELECT sku, sum(on_hand) AS total FROM l GROUP BY sku),
 r AS ({PO_RECEIPT_STATUS_SQL})
SELECT count(*) AS skus, CAST(coalesce(sum(total), 0) AS BIGINT) AS units,
  count_if(total > 0 AND total < 5) AS low_stock, count_if(total = 0) AS stockouts,
  (SELECT count(*) FROM purchase_orders WHERE status = 'In Transit') AS pos_in_transit,
  (SELECT count(*) FROM r WHERE receipt_status = 'Parcial') AS pos_partial FROM t"""

EXPORT_FILE_CHECKS_SQL = f"""WITH f AS (
  SELECT export_file AS file,
    count_if(sku IS NULL OR {_strip('sku')} <> '') AS kept,
    coalesce(sum({_qty('on_hand')}) FILTER (WHERE sku IS NULL OR {_strip('sku')} <> ''), 0) AS q
  FROM stock_export GROUP BY export_file),
 w AS (SELECT count_if(sku IS NOT NULL AND {_strip('sku')} <> '') AS kept FROM warehouse_master)
SELECT 'stock_export' AS source, file, '❌ All SKU values are empty' AS warning FROM f
  WHERE kept = 0
UNION ALL SELECT 'stock_export', file, '⚠️ On_Hand is 0 for all rows — check file' FROM f
  WHERE q = 0
UNION ALL SELECT 'warehouse_master', 'warehouse_master', '❌ All SKU values are empty' FROM w
  WHERE kept = 0"""

INGEST_WAREHOUSE_MASTER_SQL = f"""SELECT source_row, sku, {_norm('sku')} AS sku_norm, upc, wh_bin,
  {_qty('stock_qty')} AS stock_qty, brand, product_type, description, gender, color, size
FROM warehouse_master WHERE sku IS NOT NULL AND {_strip('sku')} <> ''"""

INVOICE_TEXT_ITEMS_SQL = rf"""WITH l AS (SELECT doc_id, page, line_no, text,
   regexp_matches(text, '(?i)(Article|SKU|Item|Ref)\s+(Colour|Color|Description|Desc)') AS hdr,
   regexp_matches(text, '(?i)^(Net Total|Discount|Shipping|GST|PST|Total\b|Whs Policy|Thank you)')
     AS ftr
  FROM invoice_lines),
 e AS (SELECT *, last_value(CASE WHEN hdr THEN true WHEN ftr THEN false END IGNORE NULLS)
   OVER (PARTITION BY doc_id, page ORDER BY line_no
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS inside FROM l),
 c AS (SELECT *, regexp_extract(text, '(?i)^([A-Z0-9][A-Z0-9.\-_]{{5,30}})\s+', 1) AS code,
   regexp_replace(text, '(?i)^[A-Z0-9][A-Z0-9.\-_]{{5,30}}\s+', '') AS rest
  FROM e WHERE coalesce(inside, false) AND NOT hdr AND NOT ftr)
SELECT doc_id, page, line_no, code AS sku,
  {_strip("CASE WHEN regexp_matches(rest, '(?i)\\b\\d+\\s+(Pcs|EA|Units?|Each)\\b') THEN regexp_extract(rest, '(?i)^(.*?)\\b\\d+\\s+(Pcs|EA|Units?|Each)\\b', 1) ELSE rest END")}
    AS description,
  CASE WHEN regexp_matches(rest, '(?i)\b\d+\s+(Pcs|EA|Units?|Each)\b')
    THEN CAST(regexp_extract(rest, '(?i)\b(\d+)\s+(?:Pcs|EA|Units?|Each)\b', 1) AS BIGINT)
    ELSE 1 END AS qty
FROM c WHERE code <> '' AND contains(code, '.')"""

PO_ETA_VIEW_SQL = """WITH a AS (PO_AUTO_ARRIVAL),
 p AS (SELECT p.po_id, p.brand, p.eta, p.location, a.status, a.eta_date,
   CAST(coalesce(len(p.lines), 0) AS INTEGER) AS lines,
   CAST(a.eta_date - DATE '2026-01-15' AS INTEGER) AS days
   FROM purchase_orders p JOIN a ON a.po_id = p.po_id)
SELECT po_id, brand, eta, location, status,
  CASE status WHEN 'In Transit' THEN '🚚' WHEN 'Arrived' THEN '📦' WHEN 'Completed' THEN '✅'
    WHEN 'Cancelled' THEN '❌' ELSE '📋' END AS icon,
  days,
  CASE WHEN days > 0 THEN CAST(days AS VARCHAR) || 'd away' WHEN days = 0 THEN 'Arriving today'
    WHEN days < 0 THEN CAST(-days AS VARCHAR) || 'd overdue' ELSE '' END AS eta_label,
  lines, CAST(dense_rank() OVER (ORDER BY eta_date ASC NULLS LAST) AS INTEGER) AS eta_rank
FROM p""".replace("PO_AUTO_ARRIVAL", PO_AUTO_ARRIVAL_SQL)

LEDGER_TABLE_WITH_TIER_SQL = f"""WITH l AS ({LEDGER_LEVELS_SQL})
SELECT sku, any_value(description) AS description,
  map_from_entries(list({{'k': location, 'v': on_hand}})) AS by_location,
  CAST(sum(on_hand) AS BIGINT) AS total,
  CASE WHEN sum(on_hand) = 0 THEN '🚫 Stockout' WHEN sum(on_hand) < 5 THEN '🔴 Low'
       WHEN sum(on_hand) < 10 THEN '🟡 Watch' ELSE '🟢 OK' END AS tier
FROM l GROUP BY sku"""

LEDGER_SEARCH_SQL = f"""WITH t AS ({LEDGER_TABLE_WITH_TIER_SQL})
SELECT * FROM t WHERE contains(sku, 'SOCK') OR coalesce(contains(lower(description), 'sock'), false)"""

STOCK_ALERTS_SQL = f"""WITH t AS ({LEDGER_TABLE_WITH_TIER_SQL}), r AS ({PO_RECEIPT_STATUS_SQL})
SELECT CASE WHEN total = 0 THEN 'stockout' ELSE 'low_stock' END AS kind, sku AS ref,
  coalesce(description, '—') AS detail, total, CAST(NULL AS VARCHAR) AS eta
FROM t WHERE total < 5
UNION ALL SELECT 'po_in_transit', po_id, coalesce(supplier, '—'), NULL, eta FROM purchase_orders
  WHERE status = 'In Transit'
UNION ALL SELECT 'po_partial', p.po_id, coalesce(p.supplier, '—'), NULL, p.eta
  FROM r JOIN purchase_orders p ON p.po_id = r.po_id WHERE r.receipt_status = 'Parcial'"""

# Statement per job name.
REFERENCE_SQL = {
    "store_totals_by_sku": STORE_TOTALS_BY_SKU_SQL,
    "warehouse_by_sku": WAREHOUSE_BY_SKU_SQL,
    "wh_bins_by_sku": WH_BINS_BY_SKU_SQL,
    "online_stock_by_sku": ONLINE_STOCK_BY_SKU_SQL,
    "store_membership_label": STORE_MEMBERSHIP_LABEL_SQL,
    "reconcile_stores_to_warehouse": RECONCILE_STORES_TO_WAREHOUSE_SQL,
    "accuracy_kpis": ACCURACY_KPIS_SQL,
    "pure_discrepancy": PURE_DISCREPANCY_SQL,
    "discrepancy_report": DISCREPANCY_REPORT_SQL,
    "wh_only_report": WH_ONLY_REPORT_SQL,
    "store_only_report": STORE_ONLY_REPORT_SQL,
    "cross_reference_matched": CROSS_REFERENCE_MATCHED_SQL,
    "cross_reference_store_only": CROSS_REFERENCE_STORE_ONLY_SQL,
    "cross_reference_wh_only": CROSS_REFERENCE_WH_ONLY_SQL,
    "cross_reference_summary": CROSS_REFERENCE_SUMMARY_SQL,
    "sku_errors": SKU_ERRORS_SQL,
    "sku_error_counts": SKU_ERROR_COUNTS_SQL,
    "location_stats": LOCATION_STATS_SQL,
    "store_stats": STORE_STATS_SQL,
    "store_split_by_location": STORE_SPLIT_BY_LOCATION_SQL,
    "product_rollup": PRODUCT_ROLLUP_SQL,
    "product_page_totals": PRODUCT_PAGE_TOTALS_SQL,
    "load_counts": LOAD_COUNTS_SQL,
    "normalize_skus": NORMALIZE_SKUS_SQL,
    "order_headers_first": ORDER_HEADERS_FIRST_SQL,
    "orders_summary": ORDERS_SUMMARY_SQL,
    "fulfillability": FULFILLABILITY_SQL,
    "po_header_totals": PO_HEADER_TOTALS_SQL,
    "po_receipt_status": PO_RECEIPT_STATUS_SQL,
    "po_waiting_orders": PO_WAITING_ORDERS_SQL,
    "order_intake": ORDER_INTAKE_SQL,
    "pending_shipments": PENDING_SHIPMENTS_SQL,
    "confirm_shipments": CONFIRM_SHIPMENTS_SQL,
    "variant_by_sku": VARIANT_BY_SKU_SQL,
    "ledger_levels": LEDGER_LEVELS_SQL,
    "receiving_checklist": RECEIVING_CHECKLIST_SQL,
    "apply_receipts": APPLY_RECEIPTS_SQL,
    "ingest_product_variants": INGEST_PRODUCT_VARIANTS_SQL,
    "ingest_purchase_order_lines": INGEST_PURCHASE_ORDER_LINES_SQL,
    "po_auto_arrival": PO_AUTO_ARRIVAL_SQL,
    "movement_template_checks": MOVEMENT_TEMPLATE_CHECKS_SQL,
    "unfilled_demand_with_po_cover": UNFILLED_DEMAND_WITH_PO_COVER_SQL,
    "ledger_location_share": LEDGER_LOCATION_SHARE_SQL,
    "ledger_kpis": LEDGER_KPIS_SQL,
    "export_file_checks": EXPORT_FILE_CHECKS_SQL,
    "ingest_warehouse_master": INGEST_WAREHOUSE_MASTER_SQL,
    "invoice_text_items": INVOICE_TEXT_ITEMS_SQL,
    "po_eta_view": PO_ETA_VIEW_SQL,
    "ledger_table_with_tier": LEDGER_TABLE_WITH_TIER_SQL,
    "ledger_search": LEDGER_SEARCH_SQL,
    "stock_alerts": STOCK_ALERTS_SQL,
}
