-- Line-total band by the exact quartiles (rounded to 4 places) of all line totals.
WITH s AS (SELECT * FROM fato_vendas WHERE vl_total IS NOT NULL),
c AS (
  SELECT CAST(round(quantile_cont(CAST(vl_total AS DOUBLE), 0.25), 4) AS DECIMAL(38,4)) AS q25,
         CAST(round(quantile_cont(CAST(vl_total AS DOUBLE), 0.75), 4) AS DECIMAL(38,4)) AS q75
  FROM s
)
SELECT s.fato_id, s.vl_total,
       CASE WHEN s.vl_total <= c.q25 THEN 'Low' WHEN s.vl_total <= c.q75 THEN 'Medium'
            ELSE 'High' END AS faixa_venda
FROM s, c
