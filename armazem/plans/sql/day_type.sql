-- Weekend or working day of each sale's calendar day.
WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS data_sk, CAST(month(d) AS TINYINT) AS mes,
         dayofweek(d) IN (0, 6) AS fim_de_semana, CAST(d AS DATE) AS dia
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2050-12-31', INTERVAL 1 DAY) AS t(d)
), s AS (SELECT * FROM fato_vendas WHERE vl_total IS NOT NULL)
SELECT s.fato_id, CASE WHEN cal.fim_de_semana THEN 'Fim de Semana' ELSE 'Dia Útil' END AS tipo_dia
FROM s LEFT JOIN cal ON cal.data_sk = s.data_sk
