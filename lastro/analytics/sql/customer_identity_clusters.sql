WITH RECURSIVE accounts AS (
    SELECT id_cliente, email, regexp_replace(telefone, '[^0-9]', '', 'g') AS digits FROM silver_clientes
), links AS (
    SELECT a.id_cliente AS reached, b.id_cliente AS onward FROM accounts a JOIN accounts b USING (email) WHERE email != ''
    UNION
    SELECT a.id_cliente, b.id_cliente FROM accounts a JOIN accounts b USING (digits) WHERE regexp_matches(digits, '[1-9]')
), reach AS (
    SELECT id_cliente, id_cliente AS reached FROM accounts
    UNION SELECT id_cliente, onward FROM reach JOIN links USING (reached)
)
SELECT id_cliente, id_pessoa, count(*) OVER person AS contas, sum(valor_vida) OVER person AS valor_vida_pessoa
FROM (SELECT id_cliente, min(reached) AS id_pessoa FROM reach GROUP BY ALL) JOIN valor_vida_cliente USING (id_cliente)
WINDOW person AS (PARTITION BY id_pessoa)
