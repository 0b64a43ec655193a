SELECT dimensao, id, count(*) AS transacoes, coalesce(sum(valor_total) FILTER (status = 'completed'), 0) AS receita,
       min(data_transacao) AS primeira_transacao, CASE WHEN in_bronze THEN 'rejeitado' ELSE 'desconhecido' END AS causa
FROM (
    SELECT 'clientes' AS dimensao, id_cliente AS id, id_cliente IN (SELECT id_cliente FROM bronze_clientes) AS in_bronze, *
    FROM silver_transacoes ANTI JOIN silver_clientes USING (id_cliente)
    UNION ALL
    SELECT 'produtos', id_produto, id_produto IN (SELECT id_produto FROM bronze_produtos), *
    FROM silver_transacoes ANTI JOIN silver_produtos USING (id_produto)
)
GROUP BY ALL
