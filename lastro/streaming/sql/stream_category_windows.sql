WITH orders AS (SELECT DISTINCT id_transacao, id_produto, data_transacao FROM checked_transacoes WHERE len(broken) = 0)
SELECT to_timestamp(step * 21600) AS inicio, to_timestamp((step + 4) * 21600) AS fim, categoria, count(*) AS pedidos
FROM (SELECT id_produto, floor(epoch_us(data_transacao) / 21600e6) - unnest(range(4)) AS step FROM orders)
LEFT JOIN silver_produtos USING (id_produto)
GROUP BY ALL
