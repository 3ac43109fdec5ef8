-- Rejected (table, file, key, rule): text over its limit, conflicting values for a key
-- in one file, and for sales NULL quantity or price and dates outside the calendar.
SELECT DISTINCT * FROM (
SELECT 'feed_cliente' AS tabela, source_file, cod_cliente AS chave, 'LENGTH' AS regra FROM feed_cliente WHERE length(nome) > 200 OR length(cpf) > 11 OR length(email) > 200
UNION ALL
SELECT 'feed_cliente', source_file, cod_cliente, 'CONFLICT' FROM (SELECT DISTINCT source_file, cod_cliente, nome, cpf, email, dt_nascimento FROM feed_cliente) GROUP BY source_file, cod_cliente HAVING COUNT(*) > 1
UNION ALL
SELECT 'feed_produto' AS tabela, source_file, cod_produto AS chave, 'LENGTH' AS regra FROM feed_produto WHERE length(descricao) > 300 OR length(categoria) > 100
UNION ALL
SELECT 'feed_produto', source_file, cod_produto, 'CONFLICT' FROM (SELECT DISTINCT source_file, cod_produto, descricao, categoria, preco FROM feed_produto) GROUP BY source_file, cod_produto HAVING COUNT(*) > 1
UNION ALL
SELECT 'feed_vendedor' AS tabela, source_file, cod_vendedor AS chave, 'LENGTH' AS regra FROM feed_vendedor WHERE length(nome) > 200 OR length(regiao) > 100
UNION ALL
SELECT 'feed_vendedor', source_file, cod_vendedor, 'CONFLICT' FROM (SELECT DISTINCT source_file, cod_vendedor, nome, regiao, dt_admissao FROM feed_vendedor) GROUP BY source_file, cod_vendedor HAVING COUNT(*) > 1
UNION ALL
SELECT 'feed_fornecedor' AS tabela, source_file, cod_fornecedor AS chave, 'LENGTH' AS regra FROM feed_fornecedor WHERE length(nome_fornecedor) > 200 OR length(cnpj) > 14 OR length(cidade) > 100 OR length(uf) > 2
UNION ALL
SELECT 'feed_fornecedor', source_file, cod_fornecedor, 'CONFLICT' FROM (SELECT DISTINCT source_file, cod_fornecedor, nome_fornecedor, cnpj, cidade, uf FROM feed_fornecedor) GROUP BY source_file, cod_fornecedor HAVING COUNT(*) > 1
UNION ALL
SELECT 'feed_vendas', source_file, cod_venda, 'CONFLICT' FROM (SELECT DISTINCT source_file, cod_venda, cod_cliente, cod_produto, cod_vendedor, dt_venda, qtde, valor_unitario FROM feed_vendas) GROUP BY source_file, cod_venda HAVING COUNT(*) > 1
UNION ALL
SELECT 'feed_vendas', source_file, cod_venda, 'NULL_QTDE' FROM feed_vendas WHERE qtde IS NULL
UNION ALL
SELECT 'feed_vendas', source_file, cod_venda, 'NULL_PRICE' FROM feed_vendas WHERE valor_unitario IS NULL
UNION ALL
SELECT 'feed_vendas', source_file, cod_venda, 'DATE_RANGE' FROM feed_vendas WHERE dt_venda NOT BETWEEN DATE '2000-01-01' AND DATE '2050-12-31'
)
