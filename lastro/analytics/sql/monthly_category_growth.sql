WITH monthly AS (
    SELECT categoria, mes, sum(valor_total) AS receita
    FROM completed_sales JOIN silver_produtos USING (id_produto) GROUP BY ALL
)
SELECT m.*, m.receita / sum(m.receita) OVER (PARTITION BY m.mes) AS participacao,
       m.receita / last_month.receita AS razao_mes_anterior, m.receita / last_year.receita AS razao_ano_anterior
FROM monthly m
LEFT JOIN monthly last_month ON last_month.categoria = m.categoria AND last_month.mes = m.mes - INTERVAL 1 MONTH
LEFT JOIN monthly last_year ON last_year.categoria = m.categoria AND last_year.mes = m.mes - INTERVAL 12 MONTH
