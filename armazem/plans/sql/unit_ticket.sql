-- Line total divided by quantity; NULL for a zero quantity.
WITH s AS (SELECT * FROM fato_vendas WHERE vl_total IS NOT NULL)
SELECT fato_id, CASE WHEN qtde <> 0 THEN CAST(vl_total AS DOUBLE) / qtde END AS ticket_medio
FROM s
