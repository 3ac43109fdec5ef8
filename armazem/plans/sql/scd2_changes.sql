-- Customers of the first file against the current versions: new, changed or unchanged.
WITH r AS (SELECT DISTINCT cod_cliente, nome, cpf, email, dt_nascimento FROM feed_cliente
           WHERE source_file = 'clientes_20240301.csv'),
k AS (SELECT * FROM r WHERE cod_cliente IN (SELECT cod_cliente FROM r GROUP BY cod_cliente HAVING COUNT(*) = 1)),
h AS (SELECT cod_cliente, unhex(md5(concat_ws('|', coalesce(nome, ''), coalesce(cpf, ''),
        coalesce(email, ''), coalesce(CAST(dt_nascimento AS VARCHAR), '')))) AS h FROM k)
SELECT h.cod_cliente,
       CASE WHEN d.cliente_sk IS NULL THEN 'NOVO'
            WHEN d.hash_attr IS DISTINCT FROM h.h THEN 'ALTERADO' ELSE 'SEM_ALTERACAO' END AS acao
FROM h LEFT JOIN (SELECT * FROM dim_cliente WHERE ativo) d ON d.cod_cliente = h.cod_cliente
