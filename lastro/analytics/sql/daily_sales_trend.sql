SELECT *,
       CASE WHEN row_number() OVER days >= 7 THEN avg(receita) OVER (days ROWS 6 PRECEDING) END AS media_7_dias,
       CASE WHEN row_number() OVER days >= 30 THEN avg(receita) OVER (days ROWS 29 PRECEDING) END AS media_30_dias,
       sum(receita) OVER (PARTITION BY year(data_venda) ORDER BY data_venda) AS acumulado_ano,
       lag(receita, 364) OVER days AS receita_364_dias_antes
FROM (
    SELECT data_venda, coalesce(receita_total, 0) AS receita
    FROM (SELECT unnest(generate_series(min(dia), max(dia), INTERVAL 1 DAY))::DATE AS data_venda FROM completed_sales)
    LEFT JOIN vendas_diarias USING (data_venda)
)
WINDOW days AS (ORDER BY data_venda)
