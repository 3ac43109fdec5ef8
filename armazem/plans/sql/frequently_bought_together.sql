-- Pairs of products in one basket: one customer's day, or one sale of the walk-in customer.
WITH sales AS (
  SELECT p.cod_produto, CASE WHEN c.cod_cliente = 1 THEN 'sale ' || f.fato_id ELSE c.cod_cliente || ' ' || f.data_sk END AS cesta
  FROM fato_vendas f JOIN dim_cliente c USING (cliente_sk) JOIN dim_produto p USING (produto_sk)
  WHERE f.vl_total IS NOT NULL AND f.data_sk BETWEEN 20000101 AND 20501231
    AND try_strptime(CAST(f.data_sk AS VARCHAR), '%Y%m%d') IS NOT NULL
), items AS (
  SELECT DISTINCT cesta, cod_produto FROM sales
), totals AS (
  SELECT CAST(count(DISTINCT cesta) AS DOUBLE) AS n FROM items
), held AS (
  SELECT cod_produto, CAST(count(*) AS DOUBLE) AS n FROM items GROUP BY cod_produto
), pairs AS (
  SELECT a.cod_produto AS produto_a, b.cod_produto AS produto_b, count(*) AS cestas
  FROM items a JOIN items b ON a.cesta = b.cesta AND a.cod_produto < b.cod_produto GROUP BY ALL
)
SELECT produto_a, produto_b, cestas, cestas / totals.n AS suporte, cestas / a.n AS confianca_ab, cestas / b.n AS confianca_ba,
       cestas / a.n / (b.n / totals.n) AS lift
FROM pairs JOIN held a ON a.cod_produto = produto_a JOIN held b ON b.cod_produto = produto_b, totals
