WITH notices AS (
    SELECT arquivo, count(DISTINCT id_evento) AS ids, count(*) AS deliveries
    FROM upload_events WHERE bucket != '' AND arquivo != '' GROUP BY ALL
), files AS (
    SELECT *, first_value(arquivo) OVER (PARTITION BY conteudo ORDER BY recebido_em, arquivo) AS original
    FROM landing_files
)
SELECT arquivo, coalesce(ids, 0) AS eventos, coalesce(deliveries, 0) AS entregas,
       CASE WHEN recebido_em IS NULL THEN 'sem_arquivo' WHEN ids IS NULL THEN 'sem_evento'
            WHEN ids > 1 THEN 'varios_eventos' ELSE 'ok' END AS situacao,
       CASE WHEN conteudo IS NOT NULL AND original != arquivo THEN original END AS copia_de
FROM files FULL JOIN notices USING (arquivo)
