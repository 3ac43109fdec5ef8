-- The calendar 2000-01-01 to 2050-12-31 keyed yyyyMMdd (Spark numbers Sunday 1,
-- Saturday 7; DuckDB numbers Sunday 0, Saturday 6).
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS data_sk,
       CAST(d AS DATE) AS data_completa,
       CAST(year(d) AS SMALLINT) AS ano,
       CAST(quarter(d) AS TINYINT) AS trimestre,
       CAST(month(d) AS TINYINT) AS mes,
       monthname(d) AS nome_mes,
       CAST(day(d) AS TINYINT) AS dia,
       dayname(d) AS nome_dia,
       dayofweek(d) IN (0, 6) AS fim_de_semana
FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2050-12-31', INTERVAL 1 DAY) AS t(d)
