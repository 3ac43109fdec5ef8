-- Revenue, quantity and unrounded mean line total per (year, month, product, text).
WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS data_sk, CAST(month(d) AS TINYINT) AS mes,
         dayofweek(d) IN (0, 6) AS fim_de_semana, CAST(d AS DATE) AS dia
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2050-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT CAST(year(cal.dia) AS SMALLINT) AS ano, cal.mes, p.cod_produto, p.descricao,
       CAST(SUM(f.vl_total) AS DECIMAL(38,2)) AS vendas_totais,
       CAST(SUM(f.qtde) AS BIGINT) AS qtd_total,
       CAST(SUM(f.vl_total) AS DOUBLE) / COUNT(*) AS ticket_medio
FROM fato_vendas f
LEFT JOIN dim_produto p ON p.produto_sk = f.produto_sk
LEFT JOIN cal ON cal.data_sk = f.data_sk
WHERE f.vl_total IS NOT NULL AND cal.dia IS NOT NULL AND p.cod_produto IS NOT NULL
  AND p.descricao IS NOT NULL
GROUP BY 1, 2, 3, 4
