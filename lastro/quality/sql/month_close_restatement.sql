WITH closing AS (
    SELECT month.mes, id_transacao, valor_total AS then_value
    FROM (SELECT DISTINCT mes FROM transaction_versions) month
    JOIN transaction_versions known ON make_timestamp(epoch_us(carregado_em)) < month.mes + INTERVAL 1 MONTH
    QUALIFY carregado_em = max(carregado_em) OVER (PARTITION BY month.mes, id_transacao)
        AND status = 'completed' AND known.mes = month.mes
)
SELECT mes, count(then_value) AS vendas_fechamento, coalesce(sum(then_value), 0) AS receita_fechamento,
       count(valor_total) AS vendas_atuais, coalesce(sum(valor_total), 0) AS receita_atual,
       count(*) FILTER (then_value IS NULL) AS entraram, count(*) FILTER (valor_total IS NULL) AS sairam
FROM closing FULL JOIN completed_sales USING (mes, id_transacao)
GROUP BY mes
