WITH cleaned AS (
    SELECT 'clientes' AS tabela, id_cliente AS id, carregado_em, broken,
           json_array(nome, email, telefone, endereco, cidade, estado, pais, data_cadastro, segmento_cliente) AS held
    FROM checked_clientes
    UNION ALL
    SELECT 'produtos', id_produto, carregado_em, broken,
           json_array(nome, categoria, subcategoria, preco, custo, quantidade_estoque, fornecedor, criado_em)
    FROM checked_produtos
    UNION ALL
    SELECT 'transacoes', id_transacao, carregado_em, broken, json_array(
        id_cliente, id_produto, quantidade, preco_unitario, valor_total, data_transacao, status, metodo_pagamento)
    FROM checked_transacoes
)
SELECT tabela, id, count(*) AS linhas, count(DISTINCT carregado_em) AS cargas, count(DISTINCT held) AS conteudos,
       min(carregado_em) AS primeira_carga, max(carregado_em) AS ultima_carga,
       count(DISTINCT held) FILTER (carregado_em = latest) > 1 AS empate
FROM (SELECT *, max(carregado_em) OVER (PARTITION BY tabela, id) AS latest FROM cleaned WHERE len(broken) = 0)
GROUP BY tabela, id
HAVING count(*) > 1
