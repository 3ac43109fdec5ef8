-- Findings that need attention from the type, unused-row and dangling-key audits.
SELECT 'TIPO' AS origem, campo AS item, status, CAST(inconsistencias AS DOUBLE) AS valor
FROM (WITH t AS (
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
FROM u) WHERE status <> 'OK'
UNION ALL
SELECT 'ORFAOS_DIMENSAO', dimensao, status, share
FROM (WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS k
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2050-12-31', INTERVAL 1 DAY) AS t(d)
),
d AS (
  SELECT 'Cliente' AS dimensao, 'dim_cliente' AS tabela, COUNT(*) AS total,
         COUNT(*) FILTER (WHERE cliente_sk NOT IN (SELECT cliente_sk FROM fato_vendas WHERE cliente_sk IS NOT NULL)
                          OR cliente_sk IS NULL) AS orfaos
  FROM dim_cliente
  UNION ALL
  SELECT 'Produto', 'dim_produto', COUNT(*),
         COUNT(*) FILTER (WHERE produto_sk NOT IN (SELECT produto_sk FROM fato_vendas WHERE produto_sk IS NOT NULL)
                          OR produto_sk IS NULL)
  FROM dim_produto
  UNION ALL
  SELECT 'Vendedor', 'dim_vendedor', COUNT(*),
         COUNT(*) FILTER (WHERE vendedor_sk NOT IN (SELECT vendedor_sk FROM fato_vendas WHERE vendedor_sk IS NOT NULL)
                          OR vendedor_sk IS NULL)
  FROM dim_vendedor
  UNION ALL
  SELECT 'Data', 'dim_tempo', COUNT(*),
         COUNT(*) FILTER (WHERE k NOT IN (SELECT data_sk FROM fato_vendas WHERE data_sk IS NOT NULL))
  FROM cal
), p AS (
  SELECT *, CASE WHEN total = 0 THEN 0.0 ELSE CAST(orfaos AS DOUBLE) / total * 100 END AS share FROM d
)
SELECT dimensao, share, CASE WHEN share = 0 THEN 'OK' WHEN share <= 5 THEN 'ATENÇÃO' ELSE 'CRÍTICO' END AS status FROM p) WHERE status IN ('ATENÇÃO', 'CRÍTICO')
UNION ALL
SELECT 'SEM_DIMENSAO', dimensao, status, share
FROM (WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS k
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2050-12-31', INTERVAL 1 DAY) AS t(d)
),
d AS (
  SELECT 'Cliente' AS dimensao, 'cliente_sk' AS chave_fato, COUNT(cliente_sk) AS total,
         COUNT(*) FILTER (WHERE cliente_sk IS NOT NULL AND cliente_sk NOT IN (SELECT cliente_sk FROM dim_cliente WHERE cliente_sk IS NOT NULL)) AS sem
  FROM fato_vendas
  UNION ALL
  SELECT 'Produto', 'produto_sk', COUNT(produto_sk),
         COUNT(*) FILTER (WHERE produto_sk IS NOT NULL AND produto_sk NOT IN (SELECT produto_sk FROM dim_produto WHERE produto_sk IS NOT NULL))
  FROM fato_vendas
  UNION ALL
  SELECT 'Vendedor', 'vendedor_sk', COUNT(vendedor_sk),
         COUNT(*) FILTER (WHERE vendedor_sk IS NOT NULL AND vendedor_sk NOT IN (SELECT vendedor_sk FROM dim_vendedor WHERE vendedor_sk IS NOT NULL))
  FROM fato_vendas
  UNION ALL
  SELECT 'Data', 'data_sk', COUNT(data_sk),
         COUNT(*) FILTER (WHERE data_sk IS NOT NULL AND data_sk NOT IN (SELECT k FROM cal))
  FROM fato_vendas
), p AS (
  SELECT *, CASE WHEN total = 0 THEN 0.0 ELSE CAST(sem AS DOUBLE) / total * 100 END AS share FROM d
)
SELECT dimensao, share, CASE WHEN share = 0 THEN 'OK' WHEN share <= 1 THEN 'ATENÇÃO' ELSE 'CRÍTICO' END AS status FROM p) WHERE status IN ('ATENÇÃO', 'CRÍTICO')
