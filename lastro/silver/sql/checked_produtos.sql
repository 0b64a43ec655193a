-- Every Bronze product row, cleaned, with the list of the rules it breaks.
SELECT id_produto, preco, custo, quantidade_estoque, criado_em, carregado_em,
       regexp_replace(COLUMNS(['nome', 'categoria', 'subcategoria', 'fornecedor']),
                      '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'),
       list_filter([
           CASE WHEN id_produto IS NULL THEN 'id_produto' END,
           CASE WHEN nome IS NULL THEN 'nome' END,
           CASE WHEN categoria IS NULL THEN 'categoria' END,
           CASE WHEN (preco > 0 AND NOT isnan(preco)) IS NOT TRUE THEN 'preco' END,
           CASE WHEN (quantidade_estoque >= 0) IS NOT TRUE THEN 'quantidade_estoque' END
       ], lambda rule: rule IS NOT NULL) AS broken
FROM bronze_produtos
