SELECT id_transacao, id_cliente, transacao_carregada_em, cliente_carregado_em,
       (epoch_us(cliente_carregado_em) - epoch_us(transacao_carregada_em)) / 3.6e9 AS espera_horas
FROM (
    SELECT id_transacao, id_cliente, min(carregado_em) AS transacao_carregada_em
    FROM checked_transacoes WHERE len(broken) = 0 GROUP BY ALL
)
LEFT JOIN (SELECT id_cliente, min(carregado_em) AS cliente_carregado_em FROM customer_versions GROUP BY ALL)
USING (id_cliente)
WHERE cliente_carregado_em IS NULL OR cliente_carregado_em > transacao_carregada_em
