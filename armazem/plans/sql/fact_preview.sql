-- The five fact rows with the smallest fato_id.
SELECT fato_id, data_sk, cliente_sk, produto_sk, vendedor_sk, qtde, valor_unitario, vl_total,
       cod_venda_origem
FROM fato_vendas ORDER BY fato_id LIMIT 5
