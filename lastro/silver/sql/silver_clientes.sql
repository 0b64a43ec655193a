SELECT id_cliente, nome, email, telefone, endereco, cidade, estado, pais, data_cadastro, segmento_cliente
FROM customer_versions
QUALIFY carregado_em = max(carregado_em) OVER (PARTITION BY id_cliente)
