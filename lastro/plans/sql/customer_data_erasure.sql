SELECT * REPLACE (
    CASE WHEN apagado AND nome IS NOT NULL THEN 'removido' ELSE nome END AS nome,
    CASE WHEN apagado AND email IS NOT NULL THEN 'removido' ELSE email END AS email,
    CASE WHEN NOT apagado THEN telefone END AS telefone,
    CASE WHEN NOT apagado THEN endereco END AS endereco
)
FROM (
    SELECT c.*, ultima_atividade, coalesce(DATE '2025-06-30' - ultima_atividade > 365, false) AS apagado
    FROM bronze_clientes c
    LEFT JOIN (
        SELECT id_cliente, max(dia) AS ultima_atividade
        FROM (
            SELECT id_cliente, data_cadastro AS dia FROM bronze_clientes
            UNION ALL SELECT id_cliente, dia FROM checked_transacoes
        )
        GROUP BY id_cliente
    ) USING (id_cliente)
)
