SELECT mes, categoria, (row_number() OVER (PARTITION BY mes, categoria ORDER BY receita DESC, id_produto))::INT AS posicao,
       id_produto, nome, quantidade, receita
FROM (
    SELECT mes, categoria, id_produto, nome, sum(quantidade)::BIGINT AS quantidade, round(sum(valor_total), 2) AS receita
    FROM completed_sales JOIN silver_produtos USING (id_produto) GROUP BY ALL
)
QUALIFY posicao <= 10
