-- Every Bronze customer row, cleaned, with the list of the rules it breaks.
SELECT * REPLACE (lower(email) AS email, upper(estado) AS estado),
       list_filter([
           CASE WHEN id_cliente IS NULL THEN 'id_cliente' END,
           CASE WHEN nome IS NULL THEN 'nome' END,
           CASE WHEN email IS NULL THEN 'email' END
       ], lambda rule: rule IS NOT NULL) AS broken
FROM (
    SELECT id_cliente, data_cadastro, carregado_em,
           regexp_replace(COLUMNS(* EXCLUDE (id_cliente, data_cadastro, carregado_em)),
                          '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    FROM bronze_clientes
)
