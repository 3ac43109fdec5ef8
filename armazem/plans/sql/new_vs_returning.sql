-- Every sale on a customer's earliest sale day is new; the others are returns.
WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS data_sk, CAST(month(d) AS TINYINT) AS mes,
         dayofweek(d) IN (0, 6) AS fim_de_semana, CAST(d AS DATE) AS dia
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2050-12-31', INTERVAL 1 DAY) AS t(d)
), s AS (SELECT * FROM fato_vendas WHERE vl_total IS NOT NULL),
d AS (SELECT s.fato_id, s.cliente_sk, cal.dia FROM s LEFT JOIN cal ON cal.data_sk = s.data_sk),
f AS (SELECT cliente_sk, MIN(dia) AS primeira_compra FROM d
      WHERE cliente_sk IS NOT NULL GROUP BY cliente_sk)
SELECT d.fato_id, d.cliente_sk, f.primeira_compra,
       CASE WHEN d.dia = f.primeira_compra THEN 'Novo' ELSE 'Recorrente' END AS novo_recorrente
FROM d LEFT JOIN f ON f.cliente_sk = d.cliente_sk
