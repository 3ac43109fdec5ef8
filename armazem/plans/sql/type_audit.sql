-- Declared against actual type of eight fact columns, with non-conforming values.
WITH t AS (
  SELECT COUNT(*) FILTER (WHERE NOT regexp_full_match(CAST(fato_id AS VARCHAR), '^[+-]?[0-9]+$')) AS fato_id,
         COUNT(*) FILTER (WHERE NOT regexp_full_match(CAST(cliente_sk AS VARCHAR), '^[+-]?[0-9]+$')) AS cliente_sk,
         COUNT(*) FILTER (WHERE NOT regexp_full_match(CAST(produto_sk AS VARCHAR), '^[+-]?[0-9]+$')) AS produto_sk,
         COUNT(*) FILTER (WHERE NOT regexp_full_match(CAST(vendedor_sk AS VARCHAR), '^[+-]?[0-9]+$')) AS vendedor_sk,
         COUNT(*) FILTER (WHERE NOT regexp_full_match(CAST(data_sk AS VARCHAR), '^[+-]?[0-9]+$')) AS data_sk,
         COUNT(*) FILTER (WHERE NOT regexp_full_match(CAST(qtde AS VARCHAR), '^[+-]?[0-9]+$')) AS qtde,
         COUNT(*) FILTER (WHERE NOT regexp_full_match(CAST(valor_unitario AS VARCHAR), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS valor_unitario,
         COUNT(*) FILTER (WHERE NOT regexp_full_match(CAST(vl_total AS VARCHAR), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS vl_total
  FROM fato_vendas
), u AS (
  SELECT 'fato_id' AS campo, 'integer' AS tipo_esperado, 'bigint' AS tipo_real, fato_id AS n FROM t
  UNION ALL SELECT 'cliente_sk', 'integer', 'bigint', cliente_sk FROM t
  UNION ALL SELECT 'produto_sk', 'integer', 'bigint', produto_sk FROM t
  UNION ALL SELECT 'vendedor_sk', 'integer', 'bigint', vendedor_sk FROM t
  UNION ALL SELECT 'data_sk', 'integer', 'int', data_sk FROM t
  UNION ALL SELECT 'qtde', 'integer', 'int', qtde FROM t
  UNION ALL SELECT 'valor_unitario', 'numeric', 'decimal(18,2)', valor_unitario FROM t
  UNION ALL SELECT 'vl_total', 'numeric', 'decimal(29,2)', vl_total FROM t
)
SELECT campo, tipo_esperado, tipo_real, CASE WHEN n = 0 THEN 'OK' ELSE 'INCONSISTENTE' END AS status,
       CAST(n AS BIGINT) AS inconsistencias
FROM u
