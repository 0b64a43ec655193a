SELECT id_transacao, min(carregado_em) FILTER (status = 'pending') AS pendente_desde,
       pendente_desde + INTERVAL 72 HOUR AS prazo, min(carregado_em) FILTER (status != 'pending') AS resolvido_em
FROM checked_transacoes
WHERE len(broken) = 0
GROUP BY id_transacao
HAVING (resolvido_em IS NULL OR resolvido_em > prazo) AND prazo <= (SELECT max(carregado_em) FROM transaction_versions)
