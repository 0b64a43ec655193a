SELECT id_transacao, id_cliente, id_produto, quantidade, preco_unitario, valor_total, data_transacao,
       raw_status AS status, raw_method AS metodo_pagamento, carregado_em, array_to_string(broken, ',') AS motivos,
       CASE WHEN newest IS NULL THEN 'nenhuma' WHEN newest < carregado_em THEN 'anterior' ELSE 'atual' END AS versao_silver
FROM checked_transacoes
LEFT JOIN (SELECT id_transacao, carregado_em AS newest FROM current_transactions) USING (id_transacao)
WHERE len(broken) > 0
