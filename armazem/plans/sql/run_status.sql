-- Each run with its duration in minute boundaries and the long-running alert, now = 2024-03-22.
SELECT logid, batchid, packagename, starttime, endtime, status, recordsprocessed,
       CAST(date_diff('minute', date_trunc('minute', starttime),
                      date_trunc('minute', coalesce(endtime, TIMESTAMP '2024-03-22 00:00:00'))) AS BIGINT)
         AS duracao_minutos,
       CASE WHEN status = 'RUNNING'
             AND date_diff('minute', date_trunc('minute', starttime), TIMESTAMP '2024-03-22 00:00:00') > 60
            THEN 'ALERT - Long Running' ELSE status END AS status_alerta
FROM etl_log
