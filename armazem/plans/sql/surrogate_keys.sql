-- New customers of the feeds keyed after the largest key, in business-key order.
SELECT cod_cliente,
       (SELECT coalesce(MAX(cliente_sk), 0) FROM dim_cliente) + row_number() OVER (ORDER BY cod_cliente)
         AS cliente_sk
FROM (SELECT DISTINCT cod_cliente FROM feed_cliente
      WHERE cod_cliente NOT IN (SELECT cod_cliente FROM dim_cliente WHERE cod_cliente IS NOT NULL))
