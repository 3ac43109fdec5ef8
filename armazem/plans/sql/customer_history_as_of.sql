-- Each customer's version valid on 2023-12-31 (validity [dt_inicio, dt_fim)).
SELECT cod_cliente, cliente_sk, nome, cpf, email, dt_nascimento FROM dim_cliente
WHERE dt_inicio <= DATE '2023-12-31' AND (dt_fim IS NULL OR dt_fim > DATE '2023-12-31')
