-- The seven cut points of the labels, exact and rounded to 4 places.
WITH s AS (SELECT * FROM fato_vendas WHERE vl_total IS NOT NULL),
v AS (SELECT vendedor_sk, SUM(vl_total) AS total FROM s WHERE vendedor_sk IS NOT NULL
      GROUP BY vendedor_sk),
c AS (SELECT cliente_sk, SUM(vl_total) AS total FROM s WHERE cliente_sk IS NOT NULL
      GROUP BY cliente_sk),
k AS (SELECT CASE WHEN qtde <> 0 THEN CAST(vl_total AS DOUBLE) / qtde END AS t FROM s)
SELECT 'vl_total' AS serie, 0.25::DOUBLE AS p,
       CAST(round(quantile_cont(CAST(vl_total AS DOUBLE), 0.25), 4) AS DECIMAL(38,4)) AS corte FROM s
UNION ALL SELECT 'vl_total', 0.75, CAST(round(quantile_cont(CAST(vl_total AS DOUBLE), 0.75), 4) AS DECIMAL(38,4)) FROM s
UNION ALL SELECT 'vendedor', 0.33, CAST(round(quantile_cont(CAST(total AS DOUBLE), 0.33), 4) AS DECIMAL(38,4)) FROM v
UNION ALL SELECT 'vendedor', 0.66, CAST(round(quantile_cont(CAST(total AS DOUBLE), 0.66), 4) AS DECIMAL(38,4)) FROM v
UNION ALL SELECT 'ticket', 0.5, CAST(round(quantile_cont(t, 0.5), 4) AS DECIMAL(38,4)) FROM k
UNION ALL SELECT 'cliente', 0.2, CAST(round(quantile_cont(CAST(total AS DOUBLE), 0.2), 4) AS DECIMAL(38,4)) FROM c
UNION ALL SELECT 'cliente', 0.8, CAST(round(quantile_cont(CAST(total AS DOUBLE), 0.8), 4) AS DECIMAL(38,4)) FROM c
