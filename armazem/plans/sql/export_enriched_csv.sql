-- The joined sales with band, season, seller performance, ticket, ticket class,
-- customer tier and day type, as written to CSV (digest as lower-case hex).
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
),
w AS (WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS data_sk, CAST(d AS DATE) AS data_completa,
         CAST(year(d) AS SMALLINT) AS ano, CAST(month(d) AS TINYINT) AS mes,
         CAST(quarter(d) AS TINYINT) AS trimestre, monthname(d) AS nome_mes,
         CAST(day(d) AS TINYINT) AS dia, dayname(d) AS nome_dia,
         dayofweek(d) IN (0, 6) AS fim_de_semana
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2050-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT f.fato_id, f.data_sk, f.cliente_sk, f.produto_sk, f.vendedor_sk, f.qtde,
       f.valor_unitario, f.vl_total, f.cod_venda_origem,
       c.cod_cliente, c.nome AS nome_cliente, c.cpf, c.email, c.dt_nascimento,
       c.ativo AS cliente_ativo,
       p.cod_produto, p.descricao, p.categoria, p.preco_atual, p.dt_inicio, p.dt_fim,
       p.ativo AS produto_ativo, p.hash_attr,
       v.cod_vendedor, v.nome AS nome_vendedor, v.regiao AS regiao_vendedor, v.dt_admissao,
       v.ativo AS vendedor_ativo,
       k.data_completa, k.ano, k.mes, k.trimestre, k.nome_mes, k.dia, k.nome_dia,
       k.fim_de_semana
FROM fato_vendas f
LEFT JOIN dim_cliente c ON c.cliente_sk = f.cliente_sk
LEFT JOIN dim_produto p ON p.produto_sk = f.produto_sk
LEFT JOIN dim_vendedor v ON v.vendedor_sk = f.vendedor_sk
LEFT JOIN cal k ON k.data_sk = f.data_sk
WHERE f.vl_total IS NOT NULL),
tk AS (SELECT fato_id, CASE WHEN qtde <> 0 THEN CAST(vl_total AS DOUBLE) / qtde END AS ticket_medio FROM s)
SELECT w.fato_id, w.data_sk, w.cliente_sk, w.produto_sk, w.vendedor_sk, w.qtde, w.valor_unitario,
       w.vl_total, w.cod_venda_origem, w.cod_cliente, w.nome_cliente, w.cpf, w.email,
       w.dt_nascimento, w.cliente_ativo, w.cod_produto, w.descricao, w.categoria, w.preco_atual,
       w.dt_inicio, w.dt_fim, w.produto_ativo, lower(hex(w.hash_attr)) AS hash_attr,
       w.cod_vendedor, w.nome_vendedor, w.regiao_vendedor, w.dt_admissao, w.vendedor_ativo,
       w.data_completa, w.ano, w.mes, w.trimestre, w.nome_mes, w.dia, w.nome_dia, w.fim_de_semana,
       l.faixa_venda, l.sazonalidade, CAST(vt.total AS DECIMAL(38,2)) AS total_vendas_vendedor,
       l.performance_vendedor, tk.ticket_medio, l.classificacao_ticket,
       CAST(ct.total AS DECIMAL(38,2)) AS total_vendas_cliente, l.categoria_cliente, l.tipo_dia
FROM w JOIN l ON l.fato_id = w.fato_id
LEFT JOIN vt ON vt.vendedor_sk = w.vendedor_sk
LEFT JOIN ct ON ct.cliente_sk = w.cliente_sk
JOIN tk ON tk.fato_id = w.fato_id
