SELECT mes, segmento_cliente, count(*) AS vendas, sum(valor_total) AS receita,
       count(DISTINCT s.id_cliente) AS clientes_unicos
FROM completed_sales s
ASOF LEFT JOIN customer_versions v ON v.id_cliente = s.id_cliente AND s.data_transacao >= v.carregado_em
GROUP BY ALL
