-- Non-NULL date keys whose text is a real date in neither yyyy-MM-dd nor yyyyMMdd.
WITH v AS (SELECT CAST(data_sk AS VARCHAR) AS s FROM fato_vendas WHERE data_sk IS NOT NULL)
SELECT 'data_sk' AS campo,
       COUNT(*) FILTER (WHERE NOT (
         (length(s) = 10 AND try_strptime(s, '%Y-%m-%d') IS NOT NULL)
         OR (length(s) = 8 AND regexp_full_match(s, '[0-9]{8}') AND try_strptime(s, '%Y%m%d') IS NOT NULL)
       )) AS inconsistencias
FROM v
