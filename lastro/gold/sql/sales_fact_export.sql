SELECT id_transacao, t.id_cliente, t.id_produto, quantidade, preco_unitario, valor_total, data_transacao, status,
       metodo_pagamento, mes, cidade, estado, segmento_cliente, categoria, subcategoria, fornecedor, custo,
       c.id_cliente IS NOT NULL AS cliente_conhecido, p.id_produto IS NOT NULL AS produto_conhecido
FROM current_transactions t
LEFT JOIN silver_clientes c ON c.id_cliente = t.id_cliente
LEFT JOIN silver_produtos p ON p.id_produto = t.id_produto
