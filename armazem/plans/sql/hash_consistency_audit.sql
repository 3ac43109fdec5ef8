-- Dimension rows whose stored digest differs from the digest of their tracked columns.
SELECT 'dim_cliente' AS tabela, COUNT(*) AS linhas,
       COUNT(*) FILTER (WHERE hash_attr IS DISTINCT FROM unhex(md5(concat_ws('|',
         coalesce(nome, ''), coalesce(cpf, ''), coalesce(email, ''),
         coalesce(CAST(dt_nascimento AS VARCHAR), ''))))) AS divergentes
FROM dim_cliente
UNION ALL
SELECT 'dim_produto', COUNT(*),
       COUNT(*) FILTER (WHERE hash_attr IS DISTINCT FROM unhex(md5(concat_ws('|',
         coalesce(descricao, ''), coalesce(categoria, ''), coalesce(CAST(preco_atual AS VARCHAR), '')))))
FROM dim_produto
UNION ALL
SELECT 'dim_vendedor', COUNT(*),
       COUNT(*) FILTER (WHERE hash_attr IS DISTINCT FROM unhex(md5(concat_ws('|',
         coalesce(nome, ''), coalesce(regiao, ''), coalesce(CAST(dt_admissao AS VARCHAR), '')))))
FROM dim_vendedor
UNION ALL
SELECT 'dim_fornecedor', COUNT(*),
       COUNT(*) FILTER (WHERE hash_attr IS DISTINCT FROM unhex(md5(concat_ws('|',
         coalesce(nome_fornecedor, ''), coalesce(cnpj, ''), coalesce(cidade, ''), coalesce(uf, '')))))
FROM dim_fornecedor
