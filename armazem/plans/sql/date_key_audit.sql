-- Date keys that are not 8 characters, outside 19000101..21001231 or no real day.
WITH v AS (SELECT data_sk, CAST(data_sk AS VARCHAR) AS s FROM fato_vendas WHERE data_sk IS NOT NULL)
SELECT 'data_sk' AS campo,
       COUNT(*) FILTER (WHERE length(s) <> 8 OR data_sk NOT BETWEEN 19000101 AND 21001231
                        OR try_strptime(s, '%Y%m%d') IS NULL) AS invalidos
FROM v
