SELECT mes, CASE
           WHEN len(broken) > 0 THEN 'rejeitada' WHEN place > 1 THEN 'duplicada'
           WHEN status = 'pending' THEN 'pendente' WHEN status = 'cancelled' THEN 'cancelada'
           WHEN id_produto IN (SELECT id_produto FROM silver_produtos) THEN 'vendida' ELSE 'sem_produto'
       END AS destino,
       count(*) AS linhas, coalesce(sum(valor_total) FILTER (isfinite(valor_total)), 0) AS valor
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id_transacao, len(broken) > 0
        ORDER BY carregado_em DESC, id_cliente, id_produto, quantidade, preco_unitario, valor_total, data_transacao,
                 status, metodo_pagamento) AS place
    FROM checked_transacoes
)
GROUP BY 1, 2
