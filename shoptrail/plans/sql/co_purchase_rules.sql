-- Association rules between products bought in the same session.
WITH i AS (SELECT DISTINCT session_id, product_id FROM clean_events
           WHERE event_type = 'purchase' AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM i GROUP BY product_id),
b AS (SELECT count(DISTINCT session_id) AS b FROM i),
p AS (SELECT a.product_id AS antecedent, c.product_id AS consequent, count(*) AS together
      FROM i a JOIN i c ON a.session_id = c.session_id AND a.product_id <> c.product_id
      GROUP BY ALL HAVING count(*) >= 2)
SELECT antecedent, consequent, together, together / b AS support, together / na.n AS confidence,
       (together / na.n) / (nc.n / b) AS lift
FROM p, b, n na, n nc WHERE na.product_id = antecedent AND nc.product_id = consequent
