-- Versions opened and closed per month per dimension, with keys that opened one.
SELECT 'dim_cliente' AS tabela, mes, CAST(SUM(a) AS BIGINT) AS abertas, CAST(SUM(f) AS BIGINT) AS fechadas,
       CAST(COUNT(DISTINCT cod) FILTER (WHERE a = 1) AS BIGINT) AS chaves
FROM (SELECT CAST(date_trunc('month', dt_inicio) AS DATE) AS mes, cod_cliente AS cod, 1 AS a, 0 AS f FROM dim_cliente
      UNION ALL
      SELECT CAST(date_trunc('month', dt_fim) AS DATE), NULL, 0, 1 FROM dim_cliente WHERE dt_fim IS NOT NULL)
WHERE mes IS NOT NULL GROUP BY mes
UNION ALL
SELECT 'dim_produto' AS tabela, mes, CAST(SUM(a) AS BIGINT) AS abertas, CAST(SUM(f) AS BIGINT) AS fechadas,
       CAST(COUNT(DISTINCT cod) FILTER (WHERE a = 1) AS BIGINT) AS chaves
FROM (SELECT CAST(date_trunc('month', dt_inicio) AS DATE) AS mes, cod_produto AS cod, 1 AS a, 0 AS f FROM dim_produto
      UNION ALL
      SELECT CAST(date_trunc('month', dt_fim) AS DATE), NULL, 0, 1 FROM dim_produto WHERE dt_fim IS NOT NULL)
WHERE mes IS NOT NULL GROUP BY mes
UNION ALL
SELECT 'dim_vendedor' AS tabela, mes, CAST(SUM(a) AS BIGINT) AS abertas, CAST(SUM(f) AS BIGINT) AS fechadas,
       CAST(COUNT(DISTINCT cod) FILTER (WHERE a = 1) AS BIGINT) AS chaves
FROM (SELECT CAST(date_trunc('month', dt_inicio) AS DATE) AS mes, cod_vendedor AS cod, 1 AS a, 0 AS f FROM dim_vendedor
      UNION ALL
      SELECT CAST(date_trunc('month', dt_fim) AS DATE), NULL, 0, 1 FROM dim_vendedor WHERE dt_fim IS NOT NULL)
WHERE mes IS NOT NULL GROUP BY mes
UNION ALL
SELECT 'dim_fornecedor' AS tabela, mes, CAST(SUM(a) AS BIGINT) AS abertas, CAST(SUM(f) AS BIGINT) AS fechadas,
       CAST(COUNT(DISTINCT cod) FILTER (WHERE a = 1) AS BIGINT) AS chaves
FROM (SELECT CAST(date_trunc('month', dt_inicio) AS DATE) AS mes, cod_fornecedor AS cod, 1 AS a, 0 AS f FROM dim_fornecedor
      UNION ALL
      SELECT CAST(date_trunc('month', dt_fim) AS DATE), NULL, 0, 1 FROM dim_fornecedor WHERE dt_fim IS NOT NULL)
WHERE mes IS NOT NULL GROUP BY mes
