SELECT mes, categoria, count(*) AS vendas, sum(valor_total) AS receita,
       coalesce(sum(quantidade * preco), 0) AS valor_de_tabela, count(*) FILTER (custo IS NULL) AS vendas_sem_custo,
       coalesce(sum(quantidade * custo), 0) AS custo_total,
       round(coalesce(sum(valor_total - quantidade * custo), 0), 2) AS lucro_bruto
FROM completed_sales s
ASOF LEFT JOIN product_versions v ON v.id_produto = s.id_produto AND s.data_transacao >= v.carregado_em
GROUP BY ALL
