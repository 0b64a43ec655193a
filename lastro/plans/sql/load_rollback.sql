WITH versions AS (
    SELECT *, make_timestamp(epoch_us(carregado_em))::DATE IN ('2024-05-21', '2025-01-08', '2025-06-11') AS withdrawn
    FROM (
        SELECT 'clientes' AS tabela, id_cliente AS id, carregado_em,
               json_array(nome, email, telefone, endereco, cidade, estado, pais, data_cadastro, segmento_cliente) AS content
        FROM customer_versions
        UNION ALL
        SELECT 'produtos', id_produto, carregado_em,
               json_array(nome, categoria, subcategoria, preco, custo, quantidade_estoque, fornecedor, criado_em)
        FROM product_versions
        UNION ALL
        SELECT 'transacoes', id_transacao, carregado_em,
               json_array(id_cliente, id_produto, quantidade, preco_unitario, valor_total, data_transacao, status,
                          metodo_pagamento)
        FROM transaction_versions
    )
)
SELECT tabela, id,
       CASE WHEN bool_and(withdrawn) THEN 'removido'
            WHEN arg_max(content, carregado_em) = arg_max(content, carregado_em) FILTER (NOT withdrawn) THEN 'inalterado'
            ELSE 'revertido' END AS acao,
       max(carregado_em) AS carga_retirada, max(carregado_em) FILTER (NOT withdrawn) AS carga_restaurada
FROM versions
GROUP BY tabela, id
HAVING arg_max(withdrawn, carregado_em)
