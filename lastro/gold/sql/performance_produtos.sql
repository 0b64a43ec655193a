SELECT id_produto, nome, categoria, subcategoria, preco, custo, margem_lucro, quantidade_estoque, fornecedor,
       count(id_transacao) AS total_vendas,
       coalesce(sum(quantidade), 0)::BIGINT AS quantidade_vendida, coalesce(sum(valor_total), 0) AS receita_total,
       avg(preco_unitario) AS preco_medio_vendido, max(data_transacao) AS ultima_venda
FROM silver_produtos LEFT JOIN completed_sales USING (id_produto)
GROUP BY ALL
