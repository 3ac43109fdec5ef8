-- Per entity dimension, the ten unused rows with the smallest surrogate keys.
(SELECT 'Cliente' AS dimensao, cliente_sk AS sk, cod_cliente AS cod, ativo FROM dim_cliente
 WHERE cliente_sk NOT IN (SELECT cliente_sk FROM fato_vendas WHERE cliente_sk IS NOT NULL)
 ORDER BY cliente_sk LIMIT 10)
UNION ALL
(SELECT 'Produto', produto_sk, cod_produto, ativo FROM dim_produto
 WHERE produto_sk NOT IN (SELECT produto_sk FROM fato_vendas WHERE produto_sk IS NOT NULL)
 ORDER BY produto_sk LIMIT 10)
UNION ALL
(SELECT 'Vendedor', vendedor_sk, cod_vendedor, ativo FROM dim_vendedor
 WHERE vendedor_sk NOT IN (SELECT vendedor_sk FROM fato_vendas WHERE vendedor_sk IS NOT NULL)
 ORDER BY vendedor_sk LIMIT 10)
