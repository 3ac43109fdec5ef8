-- Distinct feed rows whose sale ID is not yet in the fact.
SELECT DISTINCT * FROM feed_vendas
WHERE cod_venda NOT IN (SELECT cod_venda_origem FROM fato_vendas WHERE cod_venda_origem IS NOT NULL)
