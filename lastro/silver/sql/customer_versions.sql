-- One valid row per customer and load.
SELECT * FROM checked_clientes
WHERE len(broken) = 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY id_cliente, carregado_em
    ORDER BY nome, email, telefone, endereco, cidade, estado, pais, data_cadastro, segmento_cliente
)
