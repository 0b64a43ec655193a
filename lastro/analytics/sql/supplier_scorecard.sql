WITH range_held AS (
    SELECT fornecedor, count(*) AS produtos, count(*) FILTER (quantidade_estoque = 0) AS esgotados,
           coalesce(sum(quantidade_estoque * custo), 0) AS valor_estoque
    FROM silver_produtos GROUP BY ALL
)
SELECT r.*, count(*) FILTER (status = 'completed') AS vendas,
       coalesce(sum(valor_total) FILTER (status = 'completed'), 0) AS receita,
       count(DISTINCT id_cliente) FILTER (status = 'completed') AS clientes_unicos,
       avg((status = 'cancelled')::INT) FILTER (status != 'pending') AS taxa_cancelamento
FROM range_held r
LEFT JOIN (SELECT * FROM silver_transacoes JOIN silver_produtos USING (id_produto)) t
  ON t.fornecedor IS NOT DISTINCT FROM r.fornecedor
GROUP BY ALL
