SELECT tabela, date_trunc('month', make_timestamp(epoch_us(carregado_em)))::DATE AS mes_carga,
       sum(copies)::BIGINT AS linhas_antes, count(*) AS linhas_depois, count(DISTINCT carregado_em) AS cargas
FROM (
    SELECT 'clientes' AS tabela, *, count(*) AS copies FROM bronze_clientes GROUP BY ALL
    UNION ALL BY NAME SELECT 'produtos' AS tabela, *, count(*) AS copies FROM bronze_produtos GROUP BY ALL
    UNION ALL BY NAME SELECT 'transacoes' AS tabela, *, count(*) AS copies FROM bronze_transacoes GROUP BY ALL
)
GROUP BY ALL
