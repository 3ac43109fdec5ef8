-- Sales with a line total by month, seller region and category, with every subtotal.
WITH sales AS (
  SELECT date_trunc('month', TRY_CAST(strptime_ok AS DATE)) AS mes, v.regiao, p.categoria, f.vl_total, f.qtde, c.cod_cliente
  FROM (SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                       THEN try_strptime(CAST(data_sk AS VARCHAR), '%Y%m%d') END AS strptime_ok FROM fato_vendas) f
  LEFT JOIN dim_cliente c USING (cliente_sk)
  LEFT JOIN dim_produto p USING (produto_sk)
  LEFT JOIN dim_vendedor v USING (vendedor_sk)
  WHERE f.vl_total IS NOT NULL
), cube AS (
  SELECT grouping(mes) = 1 AS total_mes, grouping(regiao) = 1 AS total_regiao, grouping(categoria) = 1 AS total_categoria,
         CAST(mes AS DATE) AS mes, regiao AS regiao_vendedor, categoria, count(*) AS vendas, sum(vl_total) AS receita,
         CAST(sum(qtde) AS BIGINT) AS unidades, count(DISTINCT cod_cliente) AS clientes
  FROM sales GROUP BY CUBE (mes, regiao, categoria)
)
SELECT a.total_mes, a.total_regiao, a.total_categoria, a.mes, a.regiao_vendedor, a.categoria, a.vendas, a.receita, a.unidades,
       a.clientes, CAST(a.receita AS DOUBLE) / a.vendas AS ticket_medio, b.receita AS receita_ano_anterior
FROM cube a LEFT JOIN cube b
  ON b.mes = a.mes - INTERVAL 12 MONTH AND b.regiao_vendedor IS NOT DISTINCT FROM a.regiao_vendedor
 AND b.categoria IS NOT DISTINCT FROM a.categoria AND b.total_mes = a.total_mes AND b.total_regiao = a.total_regiao
 AND b.total_categoria = a.total_categoria
