WITH demand AS (
    SELECT id_produto, quantidade_estoque, dia, coalesce(sum(quantidade), 0) AS units
    FROM (SELECT *, DATE '2025-06-30' - unnest(range(90))::INT AS dia FROM silver_produtos)
    LEFT JOIN completed_sales USING (id_produto, dia)
    GROUP BY ALL
)
SELECT id_produto, quantidade_estoque, sum(units)::BIGINT AS vendido, avg(units) AS demanda_media,
       stddev_pop(units) AS demanda_desvio, quantidade_estoque / nullif(demanda_media, 0) AS dias_cobertura,
       greatest(ceil(vendido / 3)::BIGINT - quantidade_estoque, 0) AS repor,
       quantidade_estoque > 0 AND vendido = 0 AS parado
FROM demand
GROUP BY id_produto, quantidade_estoque
