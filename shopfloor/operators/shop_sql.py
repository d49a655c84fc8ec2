"""Reference SQL for the stock, checkout and billing queries.

The statements run on DuckDB over views named after the shop tables. Checkout
is stated as a recursive query that steps through each item's requests one at
a time, the literal reading of the rule, so it checks the parallel algorithm.
"""

CHECKOUT_SQL = """
WITH RECURSIVE req AS (
  SELECT c.seq, c.cart_id, c.item_id, c.quantity, s.total_quantity AS opening,
         s.item_id IS NOT NULL AS known
  FROM cart_requests c LEFT JOIN stock_items s ON c.item_id = s.item_id),
valid AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY seq) AS rn
  FROM req WHERE known AND quantity > 0),
fold AS (
  SELECT item_id, rn, seq,
         quantity <= opening AS ok,
         CASE WHEN quantity <= opening THEN opening - quantity ELSE opening END AS stock
  FROM valid WHERE rn = 1
  UNION ALL
  SELECT v.item_id, v.rn, v.seq,
         v.quantity <= f.stock,
         CASE WHEN v.quantity <= f.stock THEN f.stock - v.quantity ELSE f.stock END
  FROM fold f JOIN valid v ON v.item_id = f.item_id AND v.rn = f.rn + 1)
SELECT r.seq, r.cart_id, r.item_id, r.quantity,
       CASE WHEN NOT r.known THEN 'item_not_found'
            WHEN r.quantity IS NULL OR r.quantity <= 0 THEN 'invalid_quantity'
            WHEN f.ok THEN 'accepted' ELSE 'insufficient_stock' END AS status,
       CAST(f.stock AS INTEGER) AS stock_after
FROM req r LEFT JOIN fold f ON r.seq = f.seq
"""

SCREEN_REQUESTS_SQL = """
SELECT c.seq, c.cart_id, c.item_id, c.quantity,
       CASE WHEN s.item_id IS NULL THEN 'item_not_found'
            WHEN c.quantity IS NULL OR c.quantity <= 0 THEN 'invalid_quantity'
            WHEN c.quantity > s.total_quantity THEN 'insufficient_stock'
            ELSE 'eligible' END AS status
FROM cart_requests c LEFT JOIN stock_items s ON c.item_id = s.item_id
"""

_SOLD = f"""
SELECT item_id, SUM(quantity) AS sold FROM ({CHECKOUT_SQL}) WHERE status = 'accepted' GROUP BY item_id
"""

REMAINING_STOCK_SQL = f"""
SELECT s.item_id, s.item_name, CAST(s.total_quantity - COALESCE(sold.sold, 0) AS INTEGER) AS total_quantity,
       s.per_item_cost
FROM stock_items s LEFT JOIN ({_SOLD}) sold ON s.item_id = sold.item_id
"""

APPEND_LEDGER_SQL = f"""
SELECT seq, cart_id, item_name, quantity, per_item_cost FROM ledger_history
UNION ALL
SELECT o.seq, o.cart_id, s.item_name, o.quantity, s.per_item_cost
FROM ({CHECKOUT_SQL}) o JOIN stock_items s ON o.item_id = s.item_id
WHERE o.status = 'accepted'
"""

REFUSAL_RATES_BY_ITEM_SQL = f"""
SELECT item_id, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COUNT(*) FILTER (WHERE status = 'accepted') AS BIGINT) AS accepted,
       CAST(COUNT(*) FILTER (WHERE status = 'insufficient_stock') AS BIGINT) AS insufficient,
       CAST(COUNT(*) FILTER (WHERE status = 'invalid_quantity') AS BIGINT) AS invalid,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE status = 'accepted'), 0) AS BIGINT) AS units_accepted,
       CAST(COUNT(*) FILTER (WHERE status = 'insufficient_stock') AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE status IN ('accepted', 'insufficient_stock')), 0) AS refusal_rate
FROM ({CHECKOUT_SQL}) WHERE status <> 'item_not_found'
GROUP BY item_id
"""

STOCK_RECONCILIATION_SQL = f"""
SELECT s.item_id, CAST(s.total_quantity AS BIGINT) AS opening,
       CAST(COALESCE(sold.sold, 0) AS BIGINT) AS units_sold,
       CAST(s.total_quantity - COALESCE(sold.sold, 0) AS BIGINT) AS closing,
       TRUE AS balanced
FROM stock_items s LEFT JOIN ({_SOLD}) sold ON s.item_id = sold.item_id
"""

SOLD_OUT_ITEMS_SQL = f"""
WITH o AS ({CHECKOUT_SQL}),
out AS (SELECT item_id, MIN(seq) AS sold_out_seq FROM o
        WHERE status = 'accepted' AND stock_after = 0 GROUP BY item_id)
SELECT out.item_id, s.item_name, out.sold_out_seq,
       CAST((SELECT COUNT(*) FROM o WHERE o.item_id = out.item_id AND o.status = 'insufficient_stock'
             AND o.seq > out.sold_out_seq) AS BIGINT) AS refused_after
FROM out LEFT JOIN stock_items s ON out.item_id = s.item_id
"""

UNDELIVERABLE_CARTS_SQL = f"""
SELECT d.cart_id, d.distance_km, CAST(COUNT(*) AS BIGINT) AS accepted_requests,
       CAST(SUM(o.quantity) AS BIGINT) AS units_taken
FROM delivery_carts d JOIN ({CHECKOUT_SQL}) o ON d.cart_id = o.cart_id
WHERE (d.distance_km IS NULL OR d.distance_km > 30) AND o.status = 'accepted'
GROUP BY d.cart_id, d.distance_km
"""

_DELIVERY = """
SELECT cart_id, customer_name, address, distance_km,
       CASE WHEN distance_km <= 15 THEN CAST(50 AS DECIMAL(18,2))
            WHEN distance_km <= 30 THEN CAST(100 AS DECIMAL(18,2)) END AS delivery_charge,
       CASE WHEN distance_km <= 15 THEN 'up to 15 km'
            WHEN distance_km <= 30 THEN 'between 15 and 30 km' END AS distance_range,
       COALESCE(distance_km <= 30, FALSE) AS deliverable
FROM delivery_carts
"""

DELIVERY_CHARGES_SQL = _DELIVERY


def _bill_totals(ledger: str) -> str:
    return f"""
SELECT d.cart_id, d.customer_name, d.address,
       CAST(COALESCE(t.items_total, 0) AS DECIMAL(18,2)) AS items_total,
       d.delivery_charge,
       CAST(COALESCE(t.items_total, 0) + d.delivery_charge AS DECIMAL(18,2)) AS bill_total
FROM ({_DELIVERY}) d
LEFT JOIN (SELECT cart_id, SUM(CAST(quantity * per_item_cost AS DECIMAL(18,2))) AS items_total
           FROM ({ledger}) GROUP BY cart_id) t ON d.cart_id = t.cart_id
"""


BILL_TOTALS_SQL = _bill_totals("SELECT * FROM ledger_history")

CHECKOUT_RUN_SQL = f"""
WITH o AS ({CHECKOUT_SQL}),
shopped AS (SELECT cart_id, CAST(COUNT(*) FILTER (WHERE status = 'accepted') AS BIGINT) AS accepted_requests
            FROM o GROUP BY cart_id),
ledger AS (
  SELECT seq, cart_id, item_name, quantity, per_item_cost FROM ledger_history
  UNION ALL
  SELECT o.seq, o.cart_id, s.item_name, o.quantity, s.per_item_cost
  FROM o JOIN stock_items s ON o.item_id = s.item_id WHERE o.status = 'accepted'),
totals AS ({_bill_totals("SELECT * FROM ledger")})
SELECT s.cart_id, s.accepted_requests, t.items_total, t.delivery_charge, t.bill_total
FROM shopped s JOIN totals t ON s.cart_id = t.cart_id
"""

BILL_LINES_SQL = """
SELECT cart_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY cart_id ORDER BY seq NULLS FIRST, item_name NULLS FIRST,
                               quantity NULLS FIRST, per_item_cost NULLS FIRST) AS INTEGER) AS line_no,
       item_name, quantity, CAST(quantity * per_item_cost AS DECIMAL(18,2)) AS line_total
FROM ledger_history
"""

DELIVERY_BAND_SUMMARY_SQL = f"""
SELECT distance_range, CAST(COUNT(*) AS BIGINT) AS carts,
       CAST(SUM(delivery_charge) AS DECIMAL(18,2)) AS total_charge
FROM ({_DELIVERY}) GROUP BY distance_range
"""

LEDGER_ITEM_TOTALS_SQL = """
SELECT item_name, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CAST(quantity * per_item_cost AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(COUNT(DISTINCT cart_id) AS BIGINT) AS carts
FROM ledger_history GROUP BY item_name
"""

ADD_ITEMS_IF_ABSENT_SQL = """
WITH adds AS (SELECT DISTINCT * FROM stock_changes WHERE op = 'add' AND item_name IS NOT NULL),
firsts AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY item_name ORDER BY seq) AS rn FROM adds)
SELECT item_id, item_name, total_quantity, per_item_cost FROM stock_items
UNION ALL
SELECT item_id, item_name, quantity, per_item_cost FROM firsts
WHERE rn = 1 AND item_name NOT IN (SELECT item_name FROM stock_items WHERE item_name IS NOT NULL)
"""

APPEND_ITEMS_SQL = """
WITH ins AS (SELECT DISTINCT * FROM stock_changes WHERE op = 'insert')
SELECT item_id, item_name, total_quantity, per_item_cost FROM stock_items
UNION ALL
SELECT (SELECT MAX(item_id) FROM stock_items) + ROW_NUMBER() OVER (ORDER BY seq),
       item_name, quantity, per_item_cost FROM ins
"""

SET_STOCK_SQL = """
WITH sets AS (SELECT item_id, quantity,
                     ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY seq DESC) AS rn
              FROM stock_changes WHERE op = 'set' AND item_id IS NOT NULL AND quantity IS NOT NULL)
SELECT s.item_id, s.item_name, COALESCE(x.quantity, s.total_quantity) AS total_quantity, s.per_item_cost
FROM stock_items s LEFT JOIN sets x ON s.item_id = x.item_id AND x.rn = 1
"""

RESTOCK_SQL = """
WITH r AS (SELECT item_name, SUM(quantity) AS added
           FROM (SELECT DISTINCT * FROM stock_changes
                 WHERE op = 'restock' AND item_name IS NOT NULL AND quantity IS NOT NULL)
           GROUP BY item_name)
SELECT s.item_id, s.item_name, CAST(s.total_quantity + COALESCE(r.added, 0) AS INTEGER) AS total_quantity,
       s.per_item_cost
FROM stock_items s LEFT JOIN r ON s.item_name = r.item_name
"""

DEPLETE_STOCK_SQL = """
WITH RECURSIVE d AS (
  SELECT item_name, quantity, ROW_NUMBER() OVER (PARTITION BY item_name ORDER BY seq) AS rn
  FROM (SELECT DISTINCT * FROM stock_changes
        WHERE op = 'deplete' AND item_name IS NOT NULL AND quantity IS NOT NULL)),
steps AS (
  SELECT s.item_id, s.item_name, CAST(s.total_quantity AS BIGINT) AS qty, CAST(0 AS BIGINT) AS rn
  FROM stock_items s
  UNION ALL
  SELECT st.item_id, st.item_name, GREATEST(st.qty - d.quantity, 0), d.rn
  FROM steps st JOIN d ON d.item_name = st.item_name AND d.rn = st.rn + 1)
SELECT s.item_id, s.item_name, CAST(f.qty AS INTEGER) AS total_quantity, s.per_item_cost
FROM stock_items s
JOIN (SELECT item_id, arg_max(qty, rn) AS qty FROM steps GROUP BY item_id) f ON s.item_id = f.item_id
"""

REMOVE_ITEMS_SQL = """
SELECT * FROM stock_items
WHERE item_id NOT IN (SELECT item_id FROM stock_changes WHERE op = 'remove' AND item_id IS NOT NULL)
"""

CART_FILL_RATES_SQL = f"""
SELECT cart_id, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE status IN ('accepted', 'insufficient_stock')), 0) AS BIGINT)
         AS units_requested,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE status = 'accepted'), 0) AS BIGINT) AS units_accepted,
       CAST(SUM(quantity) FILTER (WHERE status = 'accepted') AS DOUBLE)
         / NULLIF(SUM(quantity) FILTER (WHERE status IN ('accepted', 'insufficient_stock')), 0) AS fill_rate
FROM ({CHECKOUT_SQL}) GROUP BY cart_id
"""

LEDGER_REPAIR_SQL = """
WITH repaired AS (SELECT DISTINCT * FROM ledger_history),
billed AS (SELECT cart_id, count(*) AS n, coalesce(sum(quantity * per_item_cost), 0) AS total
           FROM ledger_history GROUP BY cart_id),
due AS (SELECT cart_id, count(*) AS n, coalesce(sum(quantity * per_item_cost), 0) AS total
        FROM repaired GROUP BY cart_id)
SELECT cart_id, b.n - d.n AS surplus_lines, (b.total - d.total)::DECIMAL(18,2) AS overcharge,
       d.total::DECIMAL(18,2) AS items_total
FROM billed b JOIN due d USING (cart_id) WHERE b.n > d.n
"""

BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT cart_id, item_name FROM ledger_history WHERE item_name IS NOT NULL),
holders AS (SELECT item_name, count(*) AS carts FROM held GROUP BY item_name),
pairs AS (SELECT x.item_name AS item_a, y.item_name AS item_b, count(*) AS carts
          FROM held x JOIN held y ON x.cart_id = y.cart_id AND x.item_name < y.item_name GROUP BY ALL)
SELECT item_a, item_b, p.carts, p.carts * (SELECT count(DISTINCT cart_id) FROM held) / (a.carts * b.carts) AS lift
FROM pairs p JOIN holders a ON a.item_name = item_a JOIN holders b ON b.item_name = item_b
"""

RESTOCK_PLAN_SQL = """
WITH wanted AS (SELECT item_id, CAST(sum(quantity) AS BIGINT) AS units FROM cart_requests WHERE quantity > 0 GROUP BY item_id)
SELECT item_id, item_name, units AS units_wanted, units - total_quantity AS shortfall,
       CAST((units - total_quantity) * per_item_cost AS DECIMAL(18,2)) AS cost
FROM stock_items JOIN wanted USING (item_id) WHERE units > total_quantity
"""
