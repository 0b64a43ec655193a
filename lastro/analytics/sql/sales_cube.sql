SELECT grouping(mes, categoria, estado)::INT AS nivel, mes, categoria, estado, count(*) AS vendas,
       sum(quantidade)::BIGINT AS quantidade, sum(valor_total) AS receita, count(DISTINCT id_cliente) AS clientes_unicos
FROM completed_sales LEFT JOIN silver_produtos USING (id_produto) LEFT JOIN silver_clientes USING (id_cliente)
GROUP BY CUBE (mes, categoria, estado)
HAVING count(*) > 0
