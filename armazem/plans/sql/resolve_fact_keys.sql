-- Distinct feed sales keyed to the current customer, product and seller versions.
WITH s AS (SELECT DISTINCT cod_venda, cod_cliente, cod_produto, cod_vendedor, dt_venda, qtde,
                           valor_unitario FROM feed_vendas)
SELECT s.cod_venda, c.cliente_sk, p.produto_sk, v.vendedor_sk,
       CAST(strftime(s.dt_venda, '%Y%m%d') AS INTEGER) AS data_sk, s.qtde, s.valor_unitario
FROM s
JOIN (SELECT cod_cliente, cliente_sk FROM dim_cliente WHERE ativo) c ON c.cod_cliente = s.cod_cliente
JOIN (SELECT cod_produto, produto_sk FROM dim_produto WHERE ativo) p ON p.cod_produto = s.cod_produto
JOIN (SELECT cod_vendedor, vendedor_sk FROM dim_vendedor WHERE ativo) v ON v.cod_vendedor = s.cod_vendedor
