SELECT tabela, count(broken) AS linhas_lidas, count(*) FILTER (len(broken) > 0) AS linhas_rejeitadas,
       count(*) FILTER (len(broken) = 0) - count(DISTINCT id) FILTER (len(broken) = 0) AS linhas_duplicadas,
       count(DISTINCT id) FILTER (len(broken) = 0) AS linhas_gravadas
FROM (SELECT unnest(['clientes', 'produtos', 'transacoes']) AS tabela)
LEFT JOIN (
    SELECT 'clientes' AS tabela, id_cliente AS id, broken FROM checked_clientes
    UNION ALL SELECT 'produtos', id_produto, broken FROM checked_produtos
    UNION ALL SELECT 'transacoes', id_transacao, broken FROM checked_transacoes
) USING (tabela)
GROUP BY tabela
