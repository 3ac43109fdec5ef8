-- MD5 of nome|cpf|email|dt_nascimento (NULL as empty text) per distinct customer record.
SELECT cod_cliente, nome, cpf, email, dt_nascimento,
       unhex(md5(concat_ws('|', coalesce(nome, ''), coalesce(cpf, ''), coalesce(email, ''),
                            coalesce(CAST(dt_nascimento AS VARCHAR), '')))) AS hash_attr
FROM (SELECT DISTINCT cod_cliente, nome, cpf, email, dt_nascimento FROM feed_cliente)
