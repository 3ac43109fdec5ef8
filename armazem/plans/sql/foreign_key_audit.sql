-- Each declared foreign key of the fact and the fact rows breaking it.
WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS k
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2050-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT 'FK_FATO_CLIENTE' AS nome, 'fato_vendas' AS tabela, 'dim_cliente' AS tabela_ref,
       'cliente_sk' AS coluna, 'cliente_sk' AS coluna_ref,
       COUNT(*) FILTER (WHERE cliente_sk IS NOT NULL AND cliente_sk NOT IN (SELECT cliente_sk FROM dim_cliente WHERE cliente_sk IS NOT NULL)) AS violacoes
FROM fato_vendas
UNION ALL
SELECT 'FK_FATO_PRODUTO', 'fato_vendas', 'dim_produto', 'produto_sk', 'produto_sk',
       COUNT(*) FILTER (WHERE produto_sk IS NOT NULL AND produto_sk NOT IN (SELECT produto_sk FROM dim_produto WHERE produto_sk IS NOT NULL))
FROM fato_vendas
UNION ALL
SELECT 'FK_FATO_VENDEDOR', 'fato_vendas', 'dim_vendedor', 'vendedor_sk', 'vendedor_sk',
       COUNT(*) FILTER (WHERE vendedor_sk IS NOT NULL AND vendedor_sk NOT IN (SELECT vendedor_sk FROM dim_vendedor WHERE vendedor_sk IS NOT NULL))
FROM fato_vendas
UNION ALL
SELECT 'FK_FATO_TEMPO', 'fato_vendas', 'dim_tempo', 'data_sk', 'data_sk',
       COUNT(*) FILTER (WHERE data_sk IS NOT NULL AND data_sk NOT IN (SELECT k FROM cal))
FROM fato_vendas
