-- Each Silver customer with the totals of their sales.
SELECT customer.*, count(id_transacao) AS purchases, coalesce(sum(valor_total), 0) AS spend,
       avg(valor_total) AS mean_spend, min(data_transacao) AS first_sale, max(data_transacao) AS last_sale,
       max(dia) AS last_day
FROM silver_clientes customer LEFT JOIN completed_sales USING (id_cliente)
GROUP BY ALL
