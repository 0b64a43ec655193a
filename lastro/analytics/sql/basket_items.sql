-- The distinct products of each customer and UTC day.
SELECT DISTINCT id_cliente, dia, id_produto FROM completed_sales
