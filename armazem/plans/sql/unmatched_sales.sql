-- Feed sales (file, sale) with a customer, product or seller lacking a current version.
WITH f AS (
  SELECT s.source_file, s.cod_venda,
         s.cod_cliente NOT IN (SELECT cod_cliente FROM dim_cliente WHERE ativo AND cod_cliente IS NOT NULL) AS sem_cliente,
         s.cod_produto NOT IN (SELECT cod_produto FROM dim_produto WHERE ativo AND cod_produto IS NOT NULL) AS sem_produto,
         s.cod_vendedor NOT IN (SELECT cod_vendedor FROM dim_vendedor WHERE ativo AND cod_vendedor IS NOT NULL) AS sem_vendedor
  FROM feed_vendas s
)
SELECT source_file, cod_venda, bool_or(sem_cliente) AS sem_cliente, bool_or(sem_produto) AS sem_produto,
       bool_or(sem_vendedor) AS sem_vendedor
FROM f WHERE sem_cliente OR sem_produto OR sem_vendedor
GROUP BY source_file, cod_venda
