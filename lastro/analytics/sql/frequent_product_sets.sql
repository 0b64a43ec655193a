-- By brute force: every subset of every basket.
WITH RECURSIVE subsets AS (
    SELECT id_cliente, dia, id_produto AS last_item, id_produto AS produtos, 1 AS tamanho FROM basket_items
    UNION ALL
    SELECT id_cliente, dia, id_produto, produtos || ',' || id_produto, tamanho + 1
    FROM subsets JOIN basket_items USING (id_cliente, dia)
    WHERE id_produto > last_item
)
SELECT produtos, tamanho, count(*) AS cestas,
       count(*) / (SELECT count(DISTINCT (id_cliente, dia)) FROM basket_items) AS suporte
FROM subsets
WHERE tamanho > 1
GROUP BY produtos, tamanho
HAVING count(*) >= 5
