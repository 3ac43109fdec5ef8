-- Each sale with a line total, left-joined by surrogate key to the versions it
-- was loaded with and by date key to the calendar.
WITH cal AS (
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
WHERE f.vl_total IS NOT NULL
