WITH checked AS (
    SELECT 'clientes' AS tabela, broken FROM checked_clientes
    UNION ALL SELECT 'produtos', broken FROM checked_produtos
    UNION ALL SELECT 'transacoes', broken FROM checked_transacoes
), rules AS (
    SELECT 'clientes' AS tabela, unnest(['id_cliente', 'nome', 'email']) AS regra
    UNION ALL SELECT 'produtos', unnest(['id_produto', 'nome', 'categoria', 'preco', 'quantidade_estoque'])
    UNION ALL SELECT 'transacoes', unnest(['id_transacao', 'id_cliente', 'id_produto', 'quantidade', 'preco_unitario',
                                           'valor_total', 'status', 'consistencia'])
)
SELECT tabela, regra, count(*) FILTER (list_contains(broken, regra)) AS falhas,
       count(*) FILTER (broken = [regra]) AS falhas_exclusivas, falhas / nullif(count(broken), 0) AS taxa
FROM rules LEFT JOIN checked USING (tabela)
GROUP BY tabela, regra
