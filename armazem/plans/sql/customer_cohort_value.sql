-- Customers grouped by the month of their first sale, followed month by month.
WITH sales AS (
  SELECT c.cod_cliente, CAST(date_trunc('month', d) AS DATE) AS mes, f.vl_total
  FROM (SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                       THEN try_strptime(CAST(data_sk AS VARCHAR), '%Y%m%d') END AS d FROM fato_vendas) f
  JOIN dim_cliente c USING (cliente_sk)
  WHERE f.vl_total IS NOT NULL AND d IS NOT NULL
), first_month AS (
  SELECT cod_cliente, min(mes) AS coorte FROM sales GROUP BY cod_cliente
), sizes AS (
  SELECT coorte, count(*) AS tamanho FROM first_month GROUP BY coorte
), cells AS (
  SELECT coorte, CAST(date_diff('month', coorte, mes) AS INTEGER) AS meses, count(DISTINCT cod_cliente) AS clientes,
         sum(vl_total) AS receita
  FROM sales JOIN first_month USING (cod_cliente) GROUP BY ALL
)
SELECT coorte, meses, tamanho, clientes, clientes / tamanho AS retencao, receita,
       sum(receita) OVER (PARTITION BY coorte ORDER BY meses) AS receita_acumulada,
       CAST(sum(receita) OVER (PARTITION BY coorte ORDER BY meses) AS DOUBLE) / tamanho AS valor_por_cliente
FROM cells JOIN sizes USING (coorte)
