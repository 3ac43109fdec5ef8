-- Customer revenue tiered against the 0.2 and 0.8 quantiles of customer revenue.
WITH s AS (SELECT * FROM fato_vendas WHERE vl_total IS NOT NULL),
t AS (SELECT cliente_sk, CAST(SUM(vl_total) AS DECIMAL(38,2)) AS total
      FROM s WHERE cliente_sk IS NOT NULL GROUP BY cliente_sk),
c AS (SELECT CAST(round(quantile_cont(CAST(total AS DOUBLE), 0.2), 4) AS DECIMAL(38,4)) AS p20,
             CAST(round(quantile_cont(CAST(total AS DOUBLE), 0.8), 4) AS DECIMAL(38,4)) AS p80
      FROM t)
SELECT s.fato_id, s.cliente_sk, t.total AS total_vendas_cliente,
       CASE WHEN t.total <= c.p20 THEN 'Bronze' WHEN t.total <= c.p80 THEN 'Prata'
            ELSE 'Ouro' END AS categoria_cliente
FROM s LEFT JOIN t ON t.cliente_sk = s.cliente_sk CROSS JOIN c
