-- Dimension rows no fact uses, as a share of all rows, graded at 0 and 5 percent.
WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS k
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2050-12-31', INTERVAL 1 DAY) AS t(d)
),
d AS (
  SELECT 'Cliente' AS dimensao, 'dim_cliente' AS tabela, COUNT(*) AS total,
         COUNT(*) FILTER (WHERE cliente_sk NOT IN (SELECT cliente_sk FROM fato_vendas WHERE cliente_sk IS NOT NULL)
                          OR cliente_sk IS NULL) AS orfaos
  FROM dim_cliente
  UNION ALL
  SELECT 'Produto', 'dim_produto', COUNT(*),
         COUNT(*) FILTER (WHERE produto_sk NOT IN (SELECT produto_sk FROM fato_vendas WHERE produto_sk IS NOT NULL)
                          OR produto_sk IS NULL)
  FROM dim_produto
  UNION ALL
  SELECT 'Vendedor', 'dim_vendedor', COUNT(*),
         COUNT(*) FILTER (WHERE vendedor_sk NOT IN (SELECT vendedor_sk FROM fato_vendas WHERE vendedor_sk IS NOT NULL)
                          OR vendedor_sk IS NULL)
  FROM dim_vendedor
  UNION ALL
  SELECT 'Data', 'dim_tempo', COUNT(*),
         COUNT(*) FILTER (WHERE k NOT IN (SELECT data_sk FROM fato_vendas WHERE data_sk IS NOT NULL))
  FROM cal
), p AS (
  SELECT *, CASE WHEN total = 0 THEN 0.0 ELSE CAST(orfaos AS DOUBLE) / total * 100 END AS share FROM d
)
SELECT dimensao, tabela, CAST(total AS BIGINT) AS total_registros,
       CAST(orfaos AS BIGINT) AS registros_orfaos, round_even(share, 2) AS percentual_orfaos,
       CASE WHEN share = 0 THEN 'OK' WHEN share <= 5 THEN 'ATENÇÃO' ELSE 'CRÍTICO' END AS status
FROM p
