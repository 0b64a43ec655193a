SELECT dia AS data_venda, count(*) AS total_transacoes, count(DISTINCT id_cliente) AS clientes_unicos,
       sum(valor_total) AS receita_total, sum(quantidade)::BIGINT AS itens_totais_vendidos,
       avg(valor_total) AS valor_medio_transacao
FROM completed_sales
GROUP BY ALL
