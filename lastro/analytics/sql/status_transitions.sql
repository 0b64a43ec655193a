WITH run_starts AS (
    SELECT *, lag(status) OVER (PARTITION BY id_transacao ORDER BY carregado_em) AS status_de
    FROM transaction_versions
    QUALIFY status_de IS DISTINCT FROM status
), timed AS (
    SELECT *, (epoch_us(carregado_em)
               - lag(epoch_us(carregado_em)) OVER (PARTITION BY id_transacao ORDER BY carregado_em)) / 3.6e9 AS taken
    FROM run_starts
)
SELECT status_de, status AS status_para, metodo_pagamento, count(*) AS transicoes, avg(taken) AS horas_media,
       median(taken) AS horas_mediana, max(taken) AS horas_maxima
FROM timed
WHERE status_de IS NOT NULL
GROUP BY ALL
