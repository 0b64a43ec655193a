WITH items AS (SELECT *, count(*) OVER (PARTITION BY id_produto) AS baskets FROM basket_items)
SELECT *, cestas / cestas_a AS confianca_a_b, cestas / cestas_b AS confianca_b_a,
       cestas * (SELECT count(DISTINCT (id_cliente, dia)) FROM items) / (cestas_a * cestas_b) AS lift
FROM (
    SELECT a.id_produto AS produto_a, b.id_produto AS produto_b, count(*) AS cestas, a.baskets AS cestas_a,
           b.baskets AS cestas_b
    FROM items a JOIN items b USING (id_cliente, dia)
    WHERE a.id_produto < b.id_produto
    GROUP BY ALL
)
WHERE cestas >= 3
