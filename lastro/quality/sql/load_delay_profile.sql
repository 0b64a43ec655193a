SELECT mes, count(*) FILTER (hours >= 0) AS transacoes, count(*) FILTER (hours < 0) AS futuras,
       avg((hours <= 24)::INT) FILTER (hours >= 0 AND days_closed >= 1) AS ate_1_dia,
       avg((hours <= 3 * 24)::INT) FILTER (hours >= 0 AND days_closed >= 3) AS ate_3_dias,
       avg((hours <= 7 * 24)::INT) FILTER (hours >= 0 AND days_closed >= 7) AS ate_7_dias,
       avg((hours <= 30 * 24)::INT) FILTER (hours >= 0 AND days_closed >= 30) AS ate_30_dias,
       avg((hours <= 90 * 24)::INT) FILTER (hours >= 0 AND days_closed >= 90) AS ate_90_dias,
       max(hours) FILTER (hours >= 0) AS horas_maxima
FROM (
    SELECT min(mes) AS mes, (epoch_us(min(carregado_em)) - epoch_us(min(data_transacao))) / 3.6e9 AS hours,
           (epoch_us(max(max(carregado_em)) OVER ()) - epoch_us(min(mes) + INTERVAL 1 MONTH)) / 8.64e10 AS days_closed
    FROM checked_transacoes WHERE len(broken) = 0 GROUP BY id_transacao
)
GROUP BY mes
