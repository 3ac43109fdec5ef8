-- Count, mean, sample deviation, min, interpolated quartiles and max per measure.
WITH s AS (SELECT CAST(qtde AS DOUBLE) AS qtde, CAST(valor_unitario AS DOUBLE) AS valor_unitario,
                  CAST(vl_total AS DOUBLE) AS vl_total
           FROM fato_vendas WHERE vl_total IS NOT NULL)
SELECT 'qtde' AS medida, COUNT(qtde) AS contagem, AVG(qtde) AS media, STDDEV_SAMP(qtde) AS desvio,
       MIN(qtde) AS minimo, quantile_cont(qtde, 0.25) AS q25, quantile_cont(qtde, 0.5) AS q50,
       quantile_cont(qtde, 0.75) AS q75, MAX(qtde) AS maximo FROM s
UNION ALL
SELECT 'valor_unitario', COUNT(valor_unitario), AVG(valor_unitario), STDDEV_SAMP(valor_unitario),
       MIN(valor_unitario), quantile_cont(valor_unitario, 0.25), quantile_cont(valor_unitario, 0.5),
       quantile_cont(valor_unitario, 0.75), MAX(valor_unitario) FROM s
UNION ALL
SELECT 'vl_total', COUNT(vl_total), AVG(vl_total), STDDEV_SAMP(vl_total), MIN(vl_total),
       quantile_cont(vl_total, 0.25), quantile_cont(vl_total, 0.5), quantile_cont(vl_total, 0.75),
       MAX(vl_total) FROM s
