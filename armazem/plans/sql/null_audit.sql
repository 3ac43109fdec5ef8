-- NULLs in the eight audited fact columns.
SELECT 'fato_id' AS campo, COUNT(*) FILTER (WHERE fato_id IS NULL) AS nulos FROM fato_vendas
UNION ALL SELECT 'cliente_sk', COUNT(*) FILTER (WHERE cliente_sk IS NULL) FROM fato_vendas
UNION ALL SELECT 'produto_sk', COUNT(*) FILTER (WHERE produto_sk IS NULL) FROM fato_vendas
UNION ALL SELECT 'vendedor_sk', COUNT(*) FILTER (WHERE vendedor_sk IS NULL) FROM fato_vendas
UNION ALL SELECT 'data_sk', COUNT(*) FILTER (WHERE data_sk IS NULL) FROM fato_vendas
UNION ALL SELECT 'qtde', COUNT(*) FILTER (WHERE qtde IS NULL) FROM fato_vendas
UNION ALL SELECT 'valor_unitario', COUNT(*) FILTER (WHERE valor_unitario IS NULL) FROM fato_vendas
UNION ALL SELECT 'vl_total', COUNT(*) FILTER (WHERE vl_total IS NULL) FROM fato_vendas
