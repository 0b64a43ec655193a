SELECT categoria, count(*) AS vendas, count(DISTINCT id_produto) AS produtos,
       round(sum(x * y) / sum(x * x), 9) AS elasticidade
FROM (
    SELECT categoria, id_produto, ln(preco_unitario) - avg(ln(preco_unitario)) OVER product AS x,
           ln(quantidade) - avg(ln(quantidade)) OVER product AS y
    FROM completed_sales JOIN silver_produtos USING (id_produto)
    WINDOW product AS (PARTITION BY id_produto)
    QUALIFY count(DISTINCT preco_unitario) OVER product > 1
)
GROUP BY ALL
