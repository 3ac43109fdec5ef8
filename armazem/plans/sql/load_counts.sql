-- Current customer versions and all fact rows.
SELECT (SELECT COUNT(*) FROM dim_cliente WHERE ativo) AS clientes_ativos,
       (SELECT COUNT(*) FROM fato_vendas) AS total_fatos
