SELECT arquivo,
       CASE WHEN NOT ends_with(arquivo, '.json') THEN 'ignorado' WHEN motivo IS NOT NULL THEN 'erro'
            WHEN count(entidade) = 0 THEN 'vazio' ELSE 'sucesso' END AS status,
       count(*) FILTER (entidade = 'clientes') AS quantidade_clientes,
       count(*) FILTER (entidade = 'produtos') AS quantidade_produtos,
       count(*) FILTER (entidade = 'transacoes') AS quantidade_transacoes,
       count(entidade) AS linhas_carregadas
FROM file_verdicts LEFT JOIN accepted_elements USING (arquivo)
GROUP BY arquivo, motivo
