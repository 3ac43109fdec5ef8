-- Ticket at or below the median ticket (rounded to 4 places) is low, else high.
WITH s AS (SELECT * FROM fato_vendas WHERE vl_total IS NOT NULL),
k AS (SELECT fato_id, CASE WHEN qtde <> 0 THEN CAST(vl_total AS DOUBLE) / qtde END AS ticket_medio
      FROM s),
c AS (SELECT CAST(round(quantile_cont(ticket_medio, 0.5), 4) AS DECIMAL(38,4)) AS med FROM k)
SELECT k.fato_id, k.ticket_medio,
       CASE WHEN k.ticket_medio <= CAST(c.med AS DOUBLE) THEN 'Ticket Baixo' ELSE 'Ticket Alto' END
         AS classificacao_ticket
FROM k, c
