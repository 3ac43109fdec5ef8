-- Rows, year span, distinct categories, customers and sellers of the analysable sales.
WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS data_sk, CAST(month(d) AS TINYINT) AS mes,
         dayofweek(d) IN (0, 6) AS fim_de_semana, CAST(d AS DATE) AS dia
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2050-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT COUNT(*) AS linhas, CAST(MIN(year(cal.dia)) AS SMALLINT) AS ano_inicio,
       CAST(MAX(year(cal.dia)) AS SMALLINT) AS ano_fim,
       CAST(COUNT(DISTINCT p.categoria) AS BIGINT) AS categorias,
       CAST(COUNT(DISTINCT f.cliente_sk) AS BIGINT) AS clientes,
       CAST(COUNT(DISTINCT f.vendedor_sk) AS BIGINT) AS vendedores
FROM fato_vendas f
LEFT JOIN dim_produto p ON p.produto_sk = f.produto_sk
LEFT JOIN cal ON cal.data_sk = f.data_sk
WHERE f.vl_total IS NOT NULL
