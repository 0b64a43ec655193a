-- Sales by category once the landing files have been loaded.
SELECT * FROM landed_vendas_por_categoria
