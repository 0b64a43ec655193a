WITH active AS (
    SELECT DISTINCT id_cliente, mes, min(mes) OVER (PARTITION BY id_cliente) AS debut FROM completed_sales
), compared AS (
    SELECT * FROM active
    FULL JOIN (SELECT id_cliente, (mes + INTERVAL 1 MONTH)::DATE AS mes, true AS was_active FROM active)
    USING (id_cliente, mes)
)
SELECT mes, count(debut) AS ativos, count(*) FILTER (debut = mes) AS novos, count(debut) FILTER (was_active) AS retidos,
       ativos - novos - retidos AS reativados, count(*) FILTER (was_active AND debut IS NULL) AS perdidos
FROM (SELECT unnest(generate_series(min(mes), max(mes), INTERVAL 1 MONTH))::DATE AS mes FROM active)
LEFT JOIN compared USING (mes)
GROUP BY mes
