SELECT id_produto, cents / 100 AS receita, posicao, so_far / nullif(whole, 0) AS participacao_acumulada,
       CASE WHEN (so_far - cents) * 100 < whole * 80 THEN 'A' WHEN (so_far - cents) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS classe
FROM (
    SELECT *, row_number() OVER ranking AS posicao, sum(cents) OVER ranking AS so_far, sum(cents) OVER () AS whole
    FROM (SELECT id_produto, round(receita_total * 100)::HUGEINT AS cents FROM performance_produtos)
    WINDOW ranking AS (ORDER BY cents DESC, id_produto)
)
