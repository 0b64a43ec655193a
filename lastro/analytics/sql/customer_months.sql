-- Each Silver customer in each month from sign-up through June 2025.
SELECT id_cliente, date_trunc('month', data_cadastro)::DATE AS coorte,
       unnest(generate_series(date_trunc('month', data_cadastro), DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS mes
FROM silver_clientes
