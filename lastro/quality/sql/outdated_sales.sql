SELECT s.mes, r.status AS status_posterior, count(*) AS vendas, sum(s.valor_total) AS receita
FROM completed_sales s
JOIN (
    SELECT * FROM checked_transacoes WHERE len(broken) > 0
    QUALIFY 1 = row_number() OVER (PARTITION BY id_transacao ORDER BY carregado_em DESC, status DESC NULLS LAST)
) r ON r.id_transacao = s.id_transacao AND r.carregado_em > s.carregado_em
GROUP BY ALL
