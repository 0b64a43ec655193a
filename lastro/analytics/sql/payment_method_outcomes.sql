SELECT mes, metodo_pagamento, count(*) FILTER (status = 'completed') AS concluidas,
       count(*) FILTER (status = 'pending') AS pendentes, count(*) FILTER (status = 'cancelled') AS canceladas,
       coalesce(sum(valor_total) FILTER (status = 'completed'), 0) AS valor_concluido,
       coalesce(sum(valor_total) FILTER (status = 'pending'), 0) AS valor_pendente,
       coalesce(sum(valor_total) FILTER (status = 'cancelled'), 0) AS valor_cancelado,
       canceladas / nullif(canceladas + concluidas, 0) AS taxa_cancelamento
FROM current_transactions
GROUP BY mes, metodo_pagamento
