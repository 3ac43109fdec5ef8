-- Distinct key values held by more than one row, per declared key (NULL is a value).
SELECT 'dim_cliente' AS tabela, 'cliente_sk' AS colunas, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicados FROM (SELECT COUNT(*) AS n FROM dim_cliente GROUP BY cliente_sk)
UNION ALL
SELECT 'dim_cliente' AS tabela, 'cod_cliente,dt_fim' AS colunas, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicados FROM (SELECT COUNT(*) AS n FROM dim_cliente GROUP BY cod_cliente,dt_fim)
UNION ALL
SELECT 'dim_produto' AS tabela, 'produto_sk' AS colunas, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicados FROM (SELECT COUNT(*) AS n FROM dim_produto GROUP BY produto_sk)
UNION ALL
SELECT 'dim_produto' AS tabela, 'cod_produto,dt_fim' AS colunas, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicados FROM (SELECT COUNT(*) AS n FROM dim_produto GROUP BY cod_produto,dt_fim)
UNION ALL
SELECT 'dim_vendedor' AS tabela, 'vendedor_sk' AS colunas, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicados FROM (SELECT COUNT(*) AS n FROM dim_vendedor GROUP BY vendedor_sk)
UNION ALL
SELECT 'dim_vendedor' AS tabela, 'cod_vendedor,dt_fim' AS colunas, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicados FROM (SELECT COUNT(*) AS n FROM dim_vendedor GROUP BY cod_vendedor,dt_fim)
UNION ALL
SELECT 'dim_fornecedor' AS tabela, 'fornecedor_sk' AS colunas, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicados FROM (SELECT COUNT(*) AS n FROM dim_fornecedor GROUP BY fornecedor_sk)
UNION ALL
SELECT 'dim_fornecedor' AS tabela, 'cod_fornecedor,dt_fim' AS colunas, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicados FROM (SELECT COUNT(*) AS n FROM dim_fornecedor GROUP BY cod_fornecedor,dt_fim)
UNION ALL
SELECT 'fato_vendas' AS tabela, 'fato_id' AS colunas, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicados FROM (SELECT COUNT(*) AS n FROM fato_vendas GROUP BY fato_id)
UNION ALL
SELECT 'fato_vendas' AS tabela, 'cod_venda_origem' AS colunas, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicados FROM (SELECT COUNT(*) AS n FROM fato_vendas GROUP BY cod_venda_origem)
UNION ALL
SELECT 'etl_log' AS tabela, 'logid' AS colunas, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicados FROM (SELECT COUNT(*) AS n FROM etl_log GROUP BY logid)
UNION ALL
SELECT 'feed_cliente' AS tabela, 'source_file,cod_cliente' AS colunas, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicados FROM (SELECT COUNT(*) AS n FROM feed_cliente GROUP BY source_file,cod_cliente)
UNION ALL
SELECT 'feed_produto' AS tabela, 'source_file,cod_produto' AS colunas, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicados FROM (SELECT COUNT(*) AS n FROM feed_produto GROUP BY source_file,cod_produto)
UNION ALL
SELECT 'feed_vendedor' AS tabela, 'source_file,cod_vendedor' AS colunas, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicados FROM (SELECT COUNT(*) AS n FROM feed_vendedor GROUP BY source_file,cod_vendedor)
UNION ALL
SELECT 'feed_fornecedor' AS tabela, 'source_file,cod_fornecedor' AS colunas, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicados FROM (SELECT COUNT(*) AS n FROM feed_fornecedor GROUP BY source_file,cod_fornecedor)
UNION ALL
SELECT 'feed_vendas' AS tabela, 'source_file,cod_venda' AS colunas, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicados FROM (SELECT COUNT(*) AS n FROM feed_vendas GROUP BY source_file,cod_venda)
ORDER BY tabela, colunas
