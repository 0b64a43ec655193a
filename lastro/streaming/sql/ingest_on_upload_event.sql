SELECT id_evento, arquivo, entregas, outcome AS status,
       CASE WHEN outcome = 'sucesso' THEN linhas_carregadas ELSE 0 END AS linhas_carregadas
FROM (
    SELECT *, CASE WHEN (bucket != '' AND arquivo != '') IS NOT TRUE THEN 'evento_invalido'
                   WHEN NOT ends_with(arquivo, '.json') THEN 'ignorado'
                   ELSE coalesce(status, 'nao_encontrado') END AS outcome
    FROM (SELECT id_evento, bucket, arquivo, count(*) AS entregas FROM upload_events GROUP BY ALL)
    LEFT JOIN bronze_ingest USING (arquivo)
)
