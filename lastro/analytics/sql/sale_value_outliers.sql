WITH fences AS (
    SELECT id_produto, sorted[ceil(n / 4)::INT] AS low, sorted[ceil(3 * n / 4)::INT] AS high, high + 3 * (high - low) AS fence
    FROM (SELECT id_produto, list_sort(list(round(valor_total * 100))) AS sorted, count(*) AS n
          FROM completed_sales GROUP BY ALL)
    WHERE n >= 20
)
SELECT id_transacao, id_produto, id_cliente, valor_total, low / 100 AS q1, high / 100 AS q3, fence / 100 AS limite
FROM completed_sales JOIN fences USING (id_produto)
WHERE round(valor_total * 100) > fence
