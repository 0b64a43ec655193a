SELECT tabela, make_timestamp(epoch_us(carregado_em))::DATE AS data_carga, count(*) AS linhas,
       count(DISTINCT arquivo) AS arquivos, count(DISTINCT id) AS ids_distintos
FROM (
    SELECT 'clientes' AS tabela, arquivo, carregado_em, id_cliente AS id FROM ingest_clientes
    UNION ALL SELECT 'produtos', arquivo, carregado_em, id_produto FROM ingest_produtos
    UNION ALL SELECT 'transacoes', arquivo, carregado_em, id_transacao FROM ingest_transacoes
)
GROUP BY ALL
