SELECT id_cliente, count(*) AS dias_com_compra, max(dia) AS ultimo_dia, avg(gap) AS intervalo_medio,
       median(gap) AS intervalo_mediano, max(gap) AS intervalo_maximo,
       DATE '2025-06-30' - max(dia) > 2 * median(gap) AS atrasado
FROM (
    SELECT *, dia - lag(dia) OVER (PARTITION BY id_cliente ORDER BY dia) AS gap
    FROM (SELECT DISTINCT id_cliente, dia FROM completed_sales)
)
GROUP BY id_cliente
HAVING count(*) > 1
