-- Runs per package by status, records processed, mean finished duration, latest start.
SELECT packagename, COUNT(*) AS execucoes,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') AS sucesso,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS falha,
       COUNT(*) FILTER (WHERE status = 'RUNNING') AS em_execucao,
       CAST(SUM(recordsprocessed) AS BIGINT) AS registros,
       AVG(CASE WHEN starttime IS NOT NULL AND endtime IS NOT NULL
                THEN CAST(date_diff('microsecond', starttime, endtime) AS DOUBLE) / 60000000.0 END)
         AS duracao_media_min,
       MAX(starttime) AS ultima_execucao
FROM etl_log GROUP BY packagename
