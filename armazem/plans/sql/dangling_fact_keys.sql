-- Fact rows whose non-NULL key matches no dimension row, graded at 0 and 1 percent.
WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS k
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2050-12-31', INTERVAL 1 DAY) AS t(d)
),
d AS (
  SELECT 'Cliente' AS dimensao, 'cliente_sk' AS chave_fato, COUNT(cliente_sk) AS total,
         COUNT(*) FILTER (WHERE cliente_sk IS NOT NULL AND cliente_sk NOT IN (SELECT cliente_sk FROM dim_cliente WHERE cliente_sk IS NOT NULL)) AS sem
  FROM fato_vendas
  UNION ALL
  SELECT 'Produto', 'produto_sk', COUNT(produto_sk),
         COUNT(*) FILTER (WHERE produto_sk IS NOT NULL AND produto_sk NOT IN (SELECT produto_sk FROM dim_produto WHERE produto_sk IS NOT NULL))
  FROM fato_vendas
  UNION ALL
  SELECT 'Vendedor', 'vendedor_sk', COUNT(vendedor_sk),
         COUNT(*) FILTER (WHERE vendedor_sk IS NOT NULL AND vendedor_sk NOT IN (SELECT vendedor_sk FROM dim_vendedor WHERE vendedor_sk IS NOT NULL))
  FROM fato_vendas
  UNION ALL
  SELECT 'Data', 'data_sk', COUNT(data_sk),
         COUNT(*) FILTER (WHERE data_sk IS NOT NULL AND data_sk NOT IN (SELECT k FROM cal))
  FROM fato_vendas
), p AS (
  SELECT *, CASE WHEN total = 0 THEN 0.0 ELSE CAST(sem AS DOUBLE) / total * 100 END AS share FROM d
)
SELECT dimensao, chave_fato, CAST(total AS BIGINT) AS total_fato, CAST(sem AS BIGINT) AS sem_dimensao,
       round_even(share, 2) AS percentual_sem_dim,
       CASE WHEN share = 0 THEN 'OK' WHEN share <= 1 THEN 'ATENÇÃO' ELSE 'CRÍTICO' END AS status
FROM p
