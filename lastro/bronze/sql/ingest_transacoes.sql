SELECT arquivo, posicao,
       unnest(from_json(element, '{"id_transacao": "VARCHAR", "id_cliente": "VARCHAR", "id_produto": "VARCHAR",
           "quantidade": "BIGINT", "preco_unitario": "DOUBLE", "valor_total": "DOUBLE"}')),
       regexp_replace(element ->> 'data_transacao', '^(.{19}[.\d]*)$', '\1Z')::TIMESTAMPTZ AS data_transacao,
       element ->> 'status' AS status, element ->> 'metodo_pagamento' AS metodo_pagamento, recebido_em AS carregado_em
FROM accepted_elements
WHERE entidade = 'transacoes'
