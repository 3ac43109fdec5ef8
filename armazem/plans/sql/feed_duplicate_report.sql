-- Per feed file: rows, exact copies (ignoring the load time) and keys with conflicting values.
SELECT 'feed_cliente' AS tabela, r.source_file, r.linhas, r.linhas - d.distintas AS copias,
       CAST(d.conflitos AS BIGINT) AS chaves_conflito
FROM (SELECT source_file, COUNT(*) AS linhas FROM feed_cliente GROUP BY source_file) r
JOIN (SELECT source_file, SUM(v) AS distintas, COUNT(*) FILTER (WHERE v > 1) AS conflitos
      FROM (SELECT source_file, cod_cliente, COUNT(*) AS v
            FROM (SELECT DISTINCT source_file, cod_cliente, nome,cpf,email,dt_nascimento FROM feed_cliente) GROUP BY source_file, cod_cliente)
      GROUP BY source_file) d
  ON d.source_file IS NOT DISTINCT FROM r.source_file
UNION ALL
SELECT 'feed_produto' AS tabela, r.source_file, r.linhas, r.linhas - d.distintas AS copias,
       CAST(d.conflitos AS BIGINT) AS chaves_conflito
FROM (SELECT source_file, COUNT(*) AS linhas FROM feed_produto GROUP BY source_file) r
JOIN (SELECT source_file, SUM(v) AS distintas, COUNT(*) FILTER (WHERE v > 1) AS conflitos
      FROM (SELECT source_file, cod_produto, COUNT(*) AS v
            FROM (SELECT DISTINCT source_file, cod_produto, descricao,categoria,preco FROM feed_produto) GROUP BY source_file, cod_produto)
      GROUP BY source_file) d
  ON d.source_file IS NOT DISTINCT FROM r.source_file
UNION ALL
SELECT 'feed_vendedor' AS tabela, r.source_file, r.linhas, r.linhas - d.distintas AS copias,
       CAST(d.conflitos AS BIGINT) AS chaves_conflito
FROM (SELECT source_file, COUNT(*) AS linhas FROM feed_vendedor GROUP BY source_file) r
JOIN (SELECT source_file, SUM(v) AS distintas, COUNT(*) FILTER (WHERE v > 1) AS conflitos
      FROM (SELECT source_file, cod_vendedor, COUNT(*) AS v
            FROM (SELECT DISTINCT source_file, cod_vendedor, nome,regiao,dt_admissao FROM feed_vendedor) GROUP BY source_file, cod_vendedor)
      GROUP BY source_file) d
  ON d.source_file IS NOT DISTINCT FROM r.source_file
UNION ALL
SELECT 'feed_fornecedor' AS tabela, r.source_file, r.linhas, r.linhas - d.distintas AS copias,
       CAST(d.conflitos AS BIGINT) AS chaves_conflito
FROM (SELECT source_file, COUNT(*) AS linhas FROM feed_fornecedor GROUP BY source_file) r
JOIN (SELECT source_file, SUM(v) AS distintas, COUNT(*) FILTER (WHERE v > 1) AS conflitos
      FROM (SELECT source_file, cod_fornecedor, COUNT(*) AS v
            FROM (SELECT DISTINCT source_file, cod_fornecedor, nome_fornecedor,cnpj,cidade,uf FROM feed_fornecedor) GROUP BY source_file, cod_fornecedor)
      GROUP BY source_file) d
  ON d.source_file IS NOT DISTINCT FROM r.source_file
UNION ALL
SELECT 'feed_vendas' AS tabela, r.source_file, r.linhas, r.linhas - d.distintas AS copias,
       CAST(d.conflitos AS BIGINT) AS chaves_conflito
FROM (SELECT source_file, COUNT(*) AS linhas FROM feed_vendas GROUP BY source_file) r
JOIN (SELECT source_file, SUM(v) AS distintas, COUNT(*) FILTER (WHERE v > 1) AS conflitos
      FROM (SELECT source_file, cod_venda, COUNT(*) AS v
            FROM (SELECT DISTINCT source_file, cod_venda, cod_cliente,cod_produto,cod_vendedor,dt_venda,qtde,valor_unitario FROM feed_vendas) GROUP BY source_file, cod_venda)
      GROUP BY source_file) d
  ON d.source_file IS NOT DISTINCT FROM r.source_file
