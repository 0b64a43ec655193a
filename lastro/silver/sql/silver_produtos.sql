SELECT id_produto, nome, categoria, subcategoria, preco, custo, quantidade_estoque, fornecedor, criado_em,
       round((preco - custo) / preco, 4) AS margem_lucro
FROM product_versions
QUALIFY carregado_em = max(carregado_em) OVER (PARTITION BY id_produto)
