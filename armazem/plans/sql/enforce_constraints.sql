-- Distinct feed sales (stamps ignored) breaking each declared constraint of the fact.
WITH s AS (SELECT DISTINCT cod_venda, cod_cliente, cod_produto, cod_vendedor, dt_venda, qtde,
                           valor_unitario FROM feed_vendas),
n AS (SELECT cod_venda, COUNT(*) AS c FROM s GROUP BY cod_venda)
SELECT 'NOT_NULL_QTDE' AS restricao, CAST(COUNT(*) FILTER (WHERE qtde IS NULL) AS BIGINT) AS violacoes FROM s
UNION ALL SELECT 'NOT_NULL_VALOR_UNITARIO', COUNT(*) FILTER (WHERE valor_unitario IS NULL) FROM s
UNION ALL SELECT 'UNIQUE_COD_VENDA', COUNT(*) FILTER (WHERE n.c > 1 OR s.cod_venda IN (SELECT cod_venda_origem FROM fato_vendas WHERE cod_venda_origem IS NOT NULL))
  FROM s JOIN n ON n.cod_venda = s.cod_venda
UNION ALL SELECT 'FK_CLIENTE', COUNT(*) FILTER (WHERE cod_cliente IS NULL OR cod_cliente NOT IN (SELECT cod_cliente FROM dim_cliente WHERE cod_cliente IS NOT NULL)) FROM s
UNION ALL SELECT 'FK_PRODUTO', COUNT(*) FILTER (WHERE cod_produto IS NULL OR cod_produto NOT IN (SELECT cod_produto FROM dim_produto WHERE cod_produto IS NOT NULL)) FROM s
UNION ALL SELECT 'FK_VENDEDOR', COUNT(*) FILTER (WHERE cod_vendedor IS NULL OR cod_vendedor NOT IN (SELECT cod_vendedor FROM dim_vendedor WHERE cod_vendedor IS NOT NULL)) FROM s
UNION ALL SELECT 'FK_DATA', COUNT(*) FILTER (WHERE dt_venda IS NULL OR dt_venda NOT BETWEEN DATE '2000-01-01' AND DATE '2050-12-31') FROM s
