WITH sides AS (
    SELECT 'clientes' AS tabela, id_cliente AS id, to_json(merged) AS new_row,
           (SELECT to_json(old) FROM silver_clientes old WHERE old.id_cliente = merged.id_cliente) AS old_row,
           (SELECT max(carregado_em) FROM landed_customer_versions v WHERE v.id_cliente = merged.id_cliente) AS loaded
    FROM landed_silver_clientes merged
    UNION ALL
    SELECT 'produtos', id_produto, to_json(merged),
           (SELECT to_json(old) FROM silver_produtos old WHERE old.id_produto = merged.id_produto),
           (SELECT max(carregado_em) FROM landed_product_versions v WHERE v.id_produto = merged.id_produto)
    FROM landed_silver_produtos merged
)
SELECT tabela, id, CASE WHEN old_row IS NULL THEN 'inserido' ELSE 'atualizado' END AS acao,
       CASE WHEN old_row IS NOT NULL THEN array_to_string(list_sort(list_filter(json_keys(new_row),
           lambda field: field != 'margem_lucro' AND (new_row ->> field) IS DISTINCT FROM (old_row ->> field)
       )), ',') END AS campos_alterados,
       loaded AS carregado_em
FROM sides
WHERE old_row IS NULL OR campos_alterados != ''
