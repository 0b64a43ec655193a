SELECT id_produto, arg_min(opening, since) AS estoque_inicial, sum(greatest(closing - opening + sold, 0))::BIGINT AS entradas,
       sum(sold)::BIGINT AS vendido, sum(greatest(opening - sold - closing, 0))::BIGINT AS perdas,
       arg_max(closing, since) AS estoque_final
FROM (
    SELECT i.id_produto, since, opening, closing, coalesce(sum(s.quantidade), 0) AS sold
    FROM (
        SELECT id_produto, carregado_em AS since, lead(carregado_em) OVER loads AS until,
               quantidade_estoque AS opening, lead(quantidade_estoque) OVER loads AS closing
        FROM product_versions WINDOW loads AS (PARTITION BY id_produto ORDER BY carregado_em)
    ) i
    LEFT JOIN completed_sales s ON s.id_produto = i.id_produto AND s.data_transacao >= since AND s.data_transacao < until
    WHERE until IS NOT NULL
    GROUP BY ALL
)
GROUP BY id_produto
