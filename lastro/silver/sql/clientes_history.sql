SELECT id_cliente, nome, email, telefone, endereco, cidade, estado, pais, data_cadastro, segmento_cliente,
       (row_number() OVER loads)::INT AS versao, carregado_em AS valido_de, lead(carregado_em) OVER loads AS valido_ate
FROM (
    SELECT *, [nome, email, telefone, endereco, cidade, estado, pais, data_cadastro::VARCHAR, segmento_cliente] AS held
    FROM customer_versions
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY id_cliente ORDER BY carregado_em)
)
WINDOW loads AS (PARTITION BY id_cliente ORDER BY carregado_em)
