SELECT categoria, subcategoria, count(*) AS total_transacoes, sum(quantidade)::BIGINT AS quantidade_total_vendida,
       sum(valor_total) AS receita_total, avg(valor_total) AS valor_medio_transacao,
       count(DISTINCT id_cliente) AS clientes_unicos
FROM completed_sales JOIN silver_produtos USING (id_produto)
GROUP BY ALL
