SELECT id_produto, carregado_em, status_estoque,
       lag(status_estoque) OVER (PARTITION BY id_produto ORDER BY carregado_em) AS status_anterior,
       quantidade_estoque, fornecedor
FROM (
    SELECT *, CASE WHEN quantidade_estoque = 0 THEN 'Esgotado' WHEN quantidade_estoque <= 10 THEN 'Estoque Baixo'
                   WHEN quantidade_estoque <= 50 THEN 'Estoque Médio' ELSE 'Bem Estoqueado' END AS status_estoque
    FROM product_versions
)
QUALIFY quantidade_estoque <= 10 AND status_estoque IS DISTINCT FROM status_anterior
