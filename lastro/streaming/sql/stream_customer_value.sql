SELECT id_cliente, count(*) AS numero_transacoes, sum(valor_total) AS valor_vida, max(data_transacao) AS ultima_compra,
       CASE WHEN count(*) > 10 THEN 'Alto Valor' WHEN count(*) > 5 THEN 'Valor Médio'
            ELSE 'Baixo Valor' END AS segmento_valor_cliente
FROM completed_sales
GROUP BY id_cliente
