SELECT id_transacao, lag(id_transacao) OVER alike AS id_anterior, id_cliente, id_produto, valor_total, data_transacao,
       (epoch_us(data_transacao) - lag(epoch_us(data_transacao)) OVER alike) / 1e6 AS segundos
FROM completed_sales
WINDOW alike AS (
    PARTITION BY id_cliente, id_produto, quantidade, round(valor_total, 2) ORDER BY data_transacao, id_transacao
)
QUALIFY segundos <= 60
