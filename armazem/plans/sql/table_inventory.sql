-- Row and column counts of every warehouse, feed and log table.
SELECT 'feed_cliente' AS tabela, COUNT(*) AS linhas, CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'feed_cliente') AS INTEGER) AS colunas, 'OK' AS status FROM feed_cliente
UNION ALL
SELECT 'feed_produto' AS tabela, COUNT(*) AS linhas, CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'feed_produto') AS INTEGER) AS colunas, 'OK' AS status FROM feed_produto
UNION ALL
SELECT 'feed_vendedor' AS tabela, COUNT(*) AS linhas, CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'feed_vendedor') AS INTEGER) AS colunas, 'OK' AS status FROM feed_vendedor
UNION ALL
SELECT 'feed_fornecedor' AS tabela, COUNT(*) AS linhas, CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'feed_fornecedor') AS INTEGER) AS colunas, 'OK' AS status FROM feed_fornecedor
UNION ALL
SELECT 'feed_vendas' AS tabela, COUNT(*) AS linhas, CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'feed_vendas') AS INTEGER) AS colunas, 'OK' AS status FROM feed_vendas
UNION ALL
SELECT 'dim_cliente' AS tabela, COUNT(*) AS linhas, CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'dim_cliente') AS INTEGER) AS colunas, 'OK' AS status FROM dim_cliente
UNION ALL
SELECT 'dim_produto' AS tabela, COUNT(*) AS linhas, CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'dim_produto') AS INTEGER) AS colunas, 'OK' AS status FROM dim_produto
UNION ALL
SELECT 'dim_vendedor' AS tabela, COUNT(*) AS linhas, CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'dim_vendedor') AS INTEGER) AS colunas, 'OK' AS status FROM dim_vendedor
UNION ALL
SELECT 'dim_fornecedor' AS tabela, COUNT(*) AS linhas, CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'dim_fornecedor') AS INTEGER) AS colunas, 'OK' AS status FROM dim_fornecedor
UNION ALL
SELECT 'fato_vendas' AS tabela, COUNT(*) AS linhas, CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'fato_vendas') AS INTEGER) AS colunas, 'OK' AS status FROM fato_vendas
UNION ALL
SELECT 'etl_log' AS tabela, COUNT(*) AS linhas, CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'etl_log') AS INTEGER) AS colunas, 'OK' AS status FROM etl_log
