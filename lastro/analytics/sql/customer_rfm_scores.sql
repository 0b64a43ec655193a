SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recencia DESC) - 1) // count(*) OVER ())::INT AS nota_r,
       (1 + 5 * (rank() OVER (ORDER BY frequencia) - 1) // count(*) OVER ())::INT AS nota_f,
       (1 + 5 * (rank() OVER (ORDER BY valor) - 1) // count(*) OVER ())::INT AS nota_v
FROM (
    SELECT id_cliente, dias_desde_ultima_compra AS recencia, numero_transacoes AS frequencia, round(valor_vida, 2) AS valor
    FROM valor_vida_cliente WHERE numero_transacoes > 0
)
