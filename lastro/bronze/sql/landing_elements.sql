-- The elements of the three arrays, whatever they are.
SELECT arquivo, recebido_em, entidade, (generate_subscripts(elements, 1) - 1)::INT AS posicao, unnest(elements) AS element
FROM (
    SELECT arquivo, recebido_em, unnest(['clientes', 'produtos', 'transacoes']) AS entidade,
           unnest([document -> '$.clientes[*]', document -> '$.produtos[*]', document -> '$.transacoes[*]']) AS elements
    FROM landing_documents
)
