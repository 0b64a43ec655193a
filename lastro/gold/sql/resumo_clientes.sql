SELECT id_cliente, nome, email, cidade, estado, segmento_cliente, data_cadastro, purchases AS total_transacoes,
       spend AS valor_total_gasto, mean_spend AS valor_medio_transacao, last_sale AS ultima_transacao,
       first_sale AS primeira_transacao
FROM customer_purchases
