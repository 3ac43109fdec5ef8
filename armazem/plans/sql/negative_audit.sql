-- Values below zero in the three measures.
SELECT 'qtde' AS campo, COUNT(*) FILTER (WHERE qtde < 0) AS negativos FROM fato_vendas
UNION ALL SELECT 'valor_unitario', COUNT(*) FILTER (WHERE valor_unitario < 0) FROM fato_vendas
UNION ALL SELECT 'vl_total', COUNT(*) FILTER (WHERE vl_total < 0) FROM fato_vendas
