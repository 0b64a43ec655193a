WITH sent AS (
    SELECT * EXCLUDE (status, metodo_pagamento, canal, cupom),
           regexp_replace(COLUMNS(['status', 'metodo_pagamento', 'canal', 'cupom']),
                          '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    FROM ingest_transacoes JOIN (
        SELECT arquivo, posicao,
               CASE WHEN json_type(element, '$.canal') = 'VARCHAR' THEN element ->> '$.canal' END AS canal,
               CASE WHEN json_type(element, '$.cupom.codigo') = 'VARCHAR' THEN element ->> '$.cupom.codigo' END AS cupom
        FROM accepted_elements WHERE entidade = 'transacoes'
    ) USING (arquivo, posicao)
)
SELECT t.id_transacao, t.id_cliente, t.id_produto, t.quantidade, t.preco_unitario, t.valor_total, t.data_transacao,
       t.status, t.metodo_pagamento, canal, cupom
FROM landed_current_transactions t
LEFT JOIN sent s
  ON s.id_transacao = t.id_transacao AND s.carregado_em = t.carregado_em AND s.id_cliente = t.id_cliente
 AND s.id_produto = t.id_produto AND s.quantidade = t.quantidade AND s.preco_unitario = t.preco_unitario
 AND s.valor_total = t.valor_total AND s.data_transacao = t.data_transacao AND s.status = t.status
 AND s.metodo_pagamento IS NOT DISTINCT FROM t.metodo_pagamento
QUALIFY 1 = row_number() OVER (PARTITION BY t.id_transacao ORDER BY canal NULLS LAST, cupom NULLS LAST)
