-- Every Bronze transaction row, cleaned, with its raw text and the list of the rules it breaks.
SELECT *, list_filter([
           CASE WHEN id_transacao IS NULL THEN 'id_transacao' END,
           CASE WHEN id_cliente IS NULL THEN 'id_cliente' END,
           CASE WHEN id_produto IS NULL THEN 'id_produto' END,
           CASE WHEN (quantidade > 0) IS NOT TRUE THEN 'quantidade' END,
           CASE WHEN (preco_unitario > 0 AND NOT isnan(preco_unitario)) IS NOT TRUE THEN 'preco_unitario' END,
           CASE WHEN (valor_total > 0 AND NOT isnan(valor_total)) IS NOT TRUE THEN 'valor_total' END,
           CASE WHEN (status IN ('completed', 'pending', 'cancelled')) IS NOT TRUE THEN 'status' END,
           CASE WHEN (abs(round(quantidade * preco_unitario, 2) - round(valor_total, 2)) <= 0.01) IS NOT TRUE
                THEN 'consistencia' END
       ], lambda rule: rule IS NOT NULL) AS broken
FROM (
    SELECT * EXCLUDE (status, metodo_pagamento), status AS raw_status, metodo_pagamento AS raw_method,
           regexp_replace(COLUMNS(['status', 'metodo_pagamento']), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'),
           make_timestamp(epoch_us(data_transacao))::DATE AS dia,
           date_trunc('month', make_timestamp(epoch_us(data_transacao)))::DATE AS mes
    FROM bronze_transacoes
)
