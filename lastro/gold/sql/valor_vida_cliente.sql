SELECT id_cliente, nome, segmento_cliente, data_cadastro, purchases AS numero_transacoes, spend AS valor_vida,
       mean_spend AS valor_medio_pedido, last_sale AS ultima_compra,
       DATE '2025-06-30' - data_cadastro AS dias_desde_cadastro,
       DATE '2025-06-30' - last_day AS dias_desde_ultima_compra,
       CASE WHEN purchases > 10 THEN 'Alto Valor' WHEN purchases > 5 THEN 'Valor Médio'
            WHEN purchases > 0 THEN 'Baixo Valor' ELSE 'Sem Compras' END AS segmento_valor_cliente
FROM customer_purchases
