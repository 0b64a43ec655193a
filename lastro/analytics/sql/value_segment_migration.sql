WITH counted AS (
    SELECT id_cliente, m.mes, count(*) FILTER (s.mes < m.mes) AS segmento_de, count(*) FILTER (s.mes <= m.mes) AS segmento_para
    FROM customer_months m LEFT JOIN completed_sales s USING (id_cliente)
    GROUP BY ALL
), labelled AS (
    SELECT mes, CASE WHEN COLUMNS('segmento') > 10 THEN 'Alto Valor' WHEN COLUMNS('segmento') > 5 THEN 'Valor Médio'
                     WHEN COLUMNS('segmento') > 0 THEN 'Baixo Valor' ELSE 'Sem Compras' END
    FROM counted
)
SELECT *, count(*) AS clientes FROM labelled GROUP BY ALL
