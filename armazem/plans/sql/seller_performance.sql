-- Seller revenue graded against the 0.33 and 0.66 quantiles of seller revenue.
WITH s AS (SELECT * FROM fato_vendas WHERE vl_total IS NOT NULL),
t AS (SELECT vendedor_sk, CAST(SUM(vl_total) AS DECIMAL(38,2)) AS total
      FROM s WHERE vendedor_sk IS NOT NULL GROUP BY vendedor_sk),
c AS (SELECT CAST(round(quantile_cont(CAST(total AS DOUBLE), 0.33), 4) AS DECIMAL(38,4)) AS p33,
             CAST(round(quantile_cont(CAST(total AS DOUBLE), 0.66), 4) AS DECIMAL(38,4)) AS p66
      FROM t)
SELECT s.fato_id, s.vendedor_sk, t.total AS total_vendas_vendedor,
       CASE WHEN t.total <= c.p33 THEN 'Baixa Performance'
            WHEN t.total <= c.p66 THEN 'Média Performance'
            ELSE 'Alta Performance' END AS performance_vendedor
FROM s LEFT JOIN t ON t.vendedor_sk = s.vendedor_sk CROSS JOIN c
