SELECT id_produto, nome, categoria, quantidade_estoque, fornecedor,
       CASE WHEN quantidade_estoque = 0 THEN 'Esgotado' WHEN quantidade_estoque <= 10 THEN 'Estoque Baixo'
            WHEN quantidade_estoque <= 50 THEN 'Estoque Médio' ELSE 'Bem Estoqueado' END AS status_estoque,
       (SELECT coalesce(sum(quantidade), 0)::BIGINT FROM completed_sales sale
        WHERE sale.id_produto = product.id_produto AND dia >= DATE '2025-05-31') AS vendido_ultimos_30_dias
FROM silver_produtos product
