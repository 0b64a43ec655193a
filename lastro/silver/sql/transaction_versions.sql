-- One valid row per transaction and load.
SELECT * FROM checked_transacoes
WHERE len(broken) = 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY id_transacao, carregado_em
    ORDER BY id_cliente, id_produto, quantidade, preco_unitario, valor_total, data_transacao, status, metodo_pagamento
)
