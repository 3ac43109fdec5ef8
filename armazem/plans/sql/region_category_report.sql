-- Revenue, quantity, distinct products and distinct selling sellers per seller
-- region and product category of the joined versions.
SELECT v.regiao AS regiao_vendedor, p.categoria,
       CAST(SUM(f.vl_total) AS DECIMAL(38,2)) AS vendas_totais,
       CAST(SUM(f.qtde) AS BIGINT) AS qtd_total,
       CAST(COUNT(DISTINCT p.cod_produto) AS BIGINT) AS produtos_distintos,
       CAST(COUNT(DISTINCT f.vendedor_sk) AS BIGINT) AS vendedores_ativos
FROM fato_vendas f
LEFT JOIN dim_produto p ON p.produto_sk = f.produto_sk
LEFT JOIN dim_vendedor v ON v.vendedor_sk = f.vendedor_sk
WHERE f.vl_total IS NOT NULL AND v.regiao IS NOT NULL AND p.categoria IS NOT NULL
GROUP BY v.regiao, p.categoria
ORDER BY regiao_vendedor, categoria
