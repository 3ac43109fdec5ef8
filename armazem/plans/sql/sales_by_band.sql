-- Count, revenue, mean line total (half to even) and quantity per sale band.
WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS data_sk, CAST(month(d) AS TINYINT) AS mes,
         dayofweek(d) IN (0, 6) AS fim_de_semana, CAST(d AS DATE) AS dia
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2050-12-31', INTERVAL 1 DAY) AS t(d)
), s AS (SELECT * FROM fato_vendas WHERE vl_total IS NOT NULL),
vt AS (SELECT vendedor_sk, SUM(vl_total) AS total FROM s WHERE vendedor_sk IS NOT NULL
       GROUP BY vendedor_sk),
ct AS (SELECT cliente_sk, SUM(vl_total) AS total FROM s WHERE cliente_sk IS NOT NULL
       GROUP BY cliente_sk),
k AS (SELECT fato_id, CASE WHEN qtde <> 0 THEN CAST(vl_total AS DOUBLE) / qtde END AS t FROM s),
q AS (SELECT
  (SELECT CAST(round(quantile_cont(CAST(vl_total AS DOUBLE), 0.25), 4) AS DECIMAL(38,4)) FROM s) AS q25,
  (SELECT CAST(round(quantile_cont(CAST(vl_total AS DOUBLE), 0.75), 4) AS DECIMAL(38,4)) FROM s) AS q75,
  (SELECT CAST(round(quantile_cont(CAST(total AS DOUBLE), 0.33), 4) AS DECIMAL(38,4)) FROM vt) AS p33,
  (SELECT CAST(round(quantile_cont(CAST(total AS DOUBLE), 0.66), 4) AS DECIMAL(38,4)) FROM vt) AS p66,
  (SELECT CAST(round(quantile_cont(t, 0.5), 4) AS DECIMAL(38,4)) FROM k) AS med,
  (SELECT CAST(round(quantile_cont(CAST(total AS DOUBLE), 0.2), 4) AS DECIMAL(38,4)) FROM ct) AS p20,
  (SELECT CAST(round(quantile_cont(CAST(total AS DOUBLE), 0.8), 4) AS DECIMAL(38,4)) FROM ct) AS p80),
d AS (SELECT s.*, cal.mes AS mes_dia, cal.fim_de_semana, cal.dia FROM s LEFT JOIN cal ON cal.data_sk = s.data_sk),
f AS (SELECT cliente_sk, MIN(dia) AS primeira FROM d WHERE cliente_sk IS NOT NULL GROUP BY cliente_sk),
l AS (
  SELECT d.fato_id, d.vl_total, d.qtde, d.vendedor_sk, d.cliente_sk,
    CASE WHEN d.vl_total <= q.q25 THEN 'Low' WHEN d.vl_total <= q.q75 THEN 'Medium' ELSE 'High' END AS faixa_venda,
    CASE WHEN d.mes_dia IN (12, 1, 2) THEN 'Verão' WHEN d.mes_dia IN (3, 4, 5) THEN 'Outono'
         WHEN d.mes_dia IN (6, 7, 8) THEN 'Inverno' ELSE 'Primavera' END AS sazonalidade,
    CASE WHEN vt.total <= q.p33 THEN 'Baixa Performance' WHEN vt.total <= q.p66 THEN 'Média Performance'
         ELSE 'Alta Performance' END AS performance_vendedor,
    CASE WHEN k.t <= CAST(q.med AS DOUBLE) THEN 'Ticket Baixo' ELSE 'Ticket Alto' END AS classificacao_ticket,
    CASE WHEN ct.total <= q.p20 THEN 'Bronze' WHEN ct.total <= q.p80 THEN 'Prata' ELSE 'Ouro' END AS categoria_cliente,
    CASE WHEN d.fim_de_semana THEN 'Fim de Semana' ELSE 'Dia Útil' END AS tipo_dia,
    CASE WHEN d.dia = f.primeira THEN 'Novo' ELSE 'Recorrente' END AS novo_recorrente
  FROM d CROSS JOIN q
  LEFT JOIN vt ON vt.vendedor_sk = d.vendedor_sk
  LEFT JOIN ct ON ct.cliente_sk = d.cliente_sk
  LEFT JOIN k ON k.fato_id = d.fato_id
  LEFT JOIN f ON f.cliente_sk = d.cliente_sk
)
SELECT faixa_venda, COUNT(*) AS vendas, CAST(SUM(vl_total) AS DECIMAL(38,2)) AS total,
       CAST(CAST((CASE WHEN SUM(vl_total) < 0 THEN -1 ELSE 1 END) * (
         (abs(CAST(SUM(vl_total) * 100 AS HUGEINT)) // COUNT(vl_total))
         + CASE WHEN 2 * (abs(CAST(SUM(vl_total) * 100 AS HUGEINT)) % COUNT(vl_total)) > COUNT(vl_total) THEN 1
                WHEN 2 * (abs(CAST(SUM(vl_total) * 100 AS HUGEINT)) % COUNT(vl_total)) = COUNT(vl_total)
                     AND ((abs(CAST(SUM(vl_total) * 100 AS HUGEINT)) // COUNT(vl_total)) % 2) = 1 THEN 1
                ELSE 0 END) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS media, CAST(SUM(qtde) AS BIGINT) AS qtd_total
FROM l WHERE faixa_venda IS NOT NULL GROUP BY faixa_venda
