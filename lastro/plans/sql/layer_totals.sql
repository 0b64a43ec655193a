-- Row count and control total of every table and view, as of 2025-08-31.
SELECT camada, objeto, linhas, coalesce(control, 0)::DOUBLE AS total_controle
FROM (
    SELECT 'analytics' AS camada, visao AS objeto, linhas, total_controle AS control FROM publish_gold_views
    WHERE visao != 'status_inventario'
    UNION ALL SELECT 'analytics', 'status_inventario', count(DISTINCT id_produto),
                     sum(quantidade) FILTER (dia >= DATE '2025-08-01')
    FROM silver_produtos LEFT JOIN completed_sales USING (id_produto)
    UNION ALL SELECT 'bronze', 'clientes', count(*), count(DISTINCT id_cliente) FROM bronze_clientes
    UNION ALL SELECT 'bronze', 'produtos', count(*), sum(quantidade_estoque) FROM bronze_produtos
    UNION ALL SELECT 'bronze', 'transacoes', count(*), sum(valor_total) FROM bronze_transacoes
    UNION ALL SELECT 'silver', 'clientes', count(*), count(DISTINCT id_cliente) FROM silver_clientes
    UNION ALL SELECT 'silver', 'produtos', count(*), sum(quantidade_estoque) FROM silver_produtos
    UNION ALL SELECT 'silver', 'transacoes', count(*), sum(valor_total) FROM silver_transacoes
)
