SELECT merged.*, carregado_em,
       CASE WHEN stored.id_transacao IS NULL THEN 'inserido' WHEN merged IS DISTINCT FROM stored THEN 'atualizado'
            ELSE 'inalterado' END AS acao
FROM landed_silver_transacoes merged
JOIN landed_current_transactions winner ON winner.id_transacao = merged.id_transacao
LEFT JOIN silver_transacoes stored ON stored.id_transacao = merged.id_transacao
