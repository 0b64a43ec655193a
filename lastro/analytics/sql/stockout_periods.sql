WITH runs AS (
    SELECT id_produto, min(carregado_em) AS inicio, fim, count(*) AS cargas
    FROM (
        SELECT *, (SELECT min(carregado_em) FROM product_versions later
                   WHERE later.id_produto = v.id_produto AND later.carregado_em > v.carregado_em
                     AND later.quantidade_estoque > 0) AS fim
        FROM product_versions v WHERE quantidade_estoque = 0
    )
    GROUP BY ALL
)
SELECT runs.*,
       coalesce(sum(quantidade) FILTER (data_transacao >= inicio - INTERVAL 720 HOUR AND data_transacao < inicio),
                0)::BIGINT AS vendido_antes,
       coalesce(sum(quantidade) FILTER (data_transacao >= inicio AND (fim IS NULL OR data_transacao < fim)),
                0)::BIGINT AS vendido_durante
FROM runs LEFT JOIN completed_sales USING (id_produto)
GROUP BY ALL
