WITH RECURSIVE nodes AS (
  SELECT sit_site_id, prd_product_id, trim(sit_site_id) || CAST(prd_product_id AS VARCHAR) AS k, min(prd_parent_id) AS pv
  FROM catalog_products GROUP BY 1, 2
), walk AS (
  SELECT k AS start, k AS cur, [struct_pack(id := prd_product_id, k := k)] AS path, 0 AS depth FROM nodes
  UNION ALL
  SELECT w.start, n.k, list_append(w.path, struct_pack(id := n.prd_product_id, k := n.k)), w.depth + 1
  FROM walk w JOIN nodes c ON c.k = w.cur JOIN nodes n ON n.k = c.pv
  WHERE NOT list_contains(list_transform(w.path, lambda p: p.k), n.k)
), last AS (
  SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth, arg_max(path, depth) AS path FROM walk GROUP BY start
), ends AS (
  SELECT l.*, c.pv, c.prd_product_id AS cur_id, EXISTS (SELECT 1 FROM nodes n WHERE n.k = c.pv) AS parent_exists
  FROM last l JOIN nodes c ON c.k = l.cur
), cyc AS (
  SELECT e.*, list_position(list_transform(path, lambda p: p.k), pv) AS entry FROM ends e
), on_cycle AS (
  SELECT start AS k FROM cyc WHERE cyc.pv IS NOT NULL AND cyc.parent_exists AND cyc.entry = 1
), links AS (
  SELECT c.k AS child, c.pv AS parent FROM nodes c
  WHERE EXISTS (SELECT 1 FROM nodes p WHERE p.k = c.pv) AND c.k NOT IN (SELECT k FROM on_cycle)
), anc AS (
  SELECT child AS descendant, parent AS ancestor FROM links
  UNION ALL
  SELECT a.descendant, l.parent FROM anc a JOIN links l ON l.child = a.ancestor
), own AS (
  SELECT n.k, n.sit_site_id, n.prd_product_id,
         coalesce((SELECT sum(b.bid_quantity_ok * b.bid_base_current_price) FROM bids b
                   WHERE b.photo_id = 'TODATE' AND b.ite_gmv_flag = 1
                     AND b.tim_day_winning_date BETWEEN DATE '2020-01-01' AND DATE '2020-01-31'
                     AND b.ctlg_prod_id = n.prd_product_id AND b.sit_site_id = n.sit_site_id), 0) AS own_gmv
  FROM nodes n
)
SELECT o.sit_site_id, o.prd_product_id, o.own_gmv,
       o.own_gmv + coalesce((SELECT sum(d.own_gmv) FROM anc a JOIN own d ON d.k = a.descendant WHERE a.ancestor = o.k), 0)
         AS subtree_gmv,
       (SELECT count(*) FROM anc a WHERE a.ancestor = o.k) AS descendants
FROM own o
