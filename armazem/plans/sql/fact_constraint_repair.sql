-- Fact rows that break a declared constraint, with what their repair does.
WITH marked AS (
  SELECT f.*, CAST(qtde * valor_unitario AS DECIMAL(29, 2)) AS total,
         NOT (data_sk BETWEEN 20000101 AND 20501231 AND try_strptime(CAST(data_sk AS VARCHAR), '%Y%m%d') IS NOT NULL) AS sem_data,
         cliente_sk NOT IN (SELECT cliente_sk FROM dim_cliente) AS sem_cliente,
         produto_sk NOT IN (SELECT produto_sk FROM dim_produto) AS sem_produto,
         vendedor_sk NOT IN (SELECT vendedor_sk FROM dim_vendedor) AS sem_vendedor
  FROM fato_vendas f
), judged AS (
  SELECT *, CASE WHEN sem_data OR sem_cliente OR sem_produto OR sem_vendedor THEN 'QUARENTENA'
                 WHEN fato_id > min(fato_id) FILTER (NOT (sem_data OR sem_cliente OR sem_produto OR sem_vendedor))
                                OVER (PARTITION BY cod_venda_origem) THEN 'REPETIDA'
                 WHEN vl_total IS DISTINCT FROM total THEN 'RECALCULADA' END AS acao
  FROM marked
)
SELECT fato_id, cod_venda_origem, acao, sem_data, sem_cliente, sem_produto, sem_vendedor, total AS vl_total
FROM judged WHERE acao IS NOT NULL
