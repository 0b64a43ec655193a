SELECT 'resumo_clientes' AS visao, count(*) AS linhas, coalesce(sum(valor_total_gasto), 0) AS total_controle
FROM resumo_clientes
UNION ALL SELECT 'performance_produtos', count(*), coalesce(sum(receita_total), 0) FROM performance_produtos
UNION ALL SELECT 'vendas_por_categoria', count(*), coalesce(sum(receita_total), 0) FROM vendas_por_categoria
UNION ALL SELECT 'vendas_diarias', count(*), coalesce(sum(receita_total), 0) FROM vendas_diarias
UNION ALL SELECT 'valor_vida_cliente', count(*), coalesce(sum(valor_vida), 0) FROM valor_vida_cliente
UNION ALL SELECT 'status_inventario', count(*), coalesce(sum(vendido_ultimos_30_dias), 0) FROM status_inventario
