-- One valid row per product and load.
SELECT * FROM checked_produtos
WHERE len(broken) = 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY id_produto, carregado_em
    ORDER BY nome, categoria, subcategoria, preco, custo, quantidade_estoque, fornecedor, criado_em
)
