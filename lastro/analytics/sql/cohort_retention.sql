SELECT coorte, meses, tamanho, ativos, ativos / tamanho AS retencao, receita,
       sum(receita) OVER (PARTITION BY coorte ORDER BY meses) / tamanho AS receita_acumulada_por_cliente
FROM (
    SELECT coorte, date_diff('month', coorte, mes)::INT AS meses, count(DISTINCT id_cliente) AS tamanho,
           count(DISTINCT id_cliente) FILTER (id_transacao IS NOT NULL) AS ativos, coalesce(sum(valor_total), 0) AS receita
    FROM customer_months LEFT JOIN completed_sales USING (id_cliente, mes)
    GROUP BY ALL
)
