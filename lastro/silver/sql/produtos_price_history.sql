WITH changes AS (
    SELECT *, lag(preco) OVER (PARTITION BY id_produto ORDER BY carregado_em) AS preco_anterior
    FROM product_versions
    QUALIFY preco IS DISTINCT FROM preco_anterior
), periods AS (
    SELECT id_produto, carregado_em AS valido_de,
           lead(carregado_em) OVER (PARTITION BY id_produto ORDER BY carregado_em) AS valido_ate, preco, preco_anterior
    FROM changes
)
SELECT p.*, coalesce(sum(quantidade), 0)::BIGINT AS quantidade_vendida, coalesce(sum(valor_total), 0) AS receita
FROM periods p
LEFT JOIN completed_sales s
  ON s.id_produto = p.id_produto AND data_transacao >= valido_de AND data_transacao < coalesce(valido_ate, 'infinity')
GROUP BY ALL
