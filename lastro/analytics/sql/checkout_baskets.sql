WITH marked AS (
    SELECT *, epoch_us(data_transacao)
              - lag(epoch_us(data_transacao)) OVER (PARTITION BY id_cliente ORDER BY data_transacao) > 1800e6 AS breaks
    FROM completed_sales
)
SELECT id_cliente, min(data_transacao) AS inicio, max(data_transacao) AS fim, count(*) AS vendas,
       count(DISTINCT id_produto) AS produtos, sum(quantidade)::BIGINT AS quantidade, sum(valor_total) AS valor
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY id_cliente ORDER BY data_transacao) AS basket FROM marked)
GROUP BY id_cliente, basket
