SELECT id_transacao, id_cliente, id_produto, quantidade, preco_unitario, valor_total, data_transacao, status,
       metodo_pagamento
FROM current_transactions
