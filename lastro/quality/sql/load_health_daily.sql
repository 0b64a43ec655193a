WITH loads AS (
    SELECT *, make_timestamp(epoch_us(carregado_em))::DATE AS data_carga,
           epoch_us(carregado_em) - epoch_us(data_transacao) AS delay
    FROM checked_transacoes
), daily AS (
    SELECT data_carga, count(DISTINCT carregado_em) AS cargas, count(carregado_em) AS linhas,
           count(*) FILTER (len(broken) > 0) AS rejeitadas, count(*) FILTER (delay > 86400000000) AS atrasadas,
           count(*) FILTER (delay < 0) AS futuras
    FROM (SELECT unnest(generate_series(min(data_carga), max(data_carga), INTERVAL 1 DAY))::DATE AS data_carga FROM loads)
    LEFT JOIN loads USING (data_carga)
    GROUP BY data_carga
)
SELECT *, CASE WHEN linhas = 0 THEN 'sem_carga' WHEN 5 * rejeitadas > linhas THEN 'rejeicao_alta'
               WHEN 7 * linhas > 2 * linhas_7_dias THEN 'pico' ELSE 'ok' END AS alerta
FROM (
    SELECT *, CASE WHEN row_number() OVER (ORDER BY data_carga) > 7 THEN
              sum(linhas) OVER (ORDER BY data_carga ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END::BIGINT AS linhas_7_dias
    FROM daily
)
