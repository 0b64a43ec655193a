SELECT restated.*, coalesce(stored.total_transacoes, 0) AS transacoes_antes
FROM landed_vendas_diarias restated LEFT JOIN vendas_diarias stored USING (data_venda)
