-- Non-NULL tax IDs that are not an optional sign and ASCII digits.
SELECT 'feed_cliente' AS tabela, 'cpf' AS campo,
       COUNT(*) FILTER (WHERE cpf IS NOT NULL AND NOT regexp_full_match(cpf, '^[+-]?[0-9]+$')) AS inconsistencias
FROM feed_cliente
UNION ALL
SELECT 'feed_fornecedor', 'cnpj',
       COUNT(*) FILTER (WHERE cnpj IS NOT NULL AND NOT regexp_full_match(cnpj, '^[+-]?[0-9]+$'))
FROM feed_fornecedor
