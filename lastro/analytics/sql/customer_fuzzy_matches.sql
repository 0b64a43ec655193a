-- DuckDB counts edits in bytes, so each pair of names is first respelled with one ASCII letter per code point.
WITH accounts AS (
    SELECT id_cliente, lower(nome) AS nome, lower(cidade) AS cidade, estado, endereco
    FROM silver_clientes WHERE nome != '' AND cidade != '' AND estado != ''
), pairs AS (
    SELECT a.id_cliente AS id_cliente_a, b.id_cliente AS id_cliente_b, a.nome AS one, b.nome AS other,
           (a.endereco = b.endereco AND a.endereco != '') IS TRUE AS mesmo_endereco,
           array_to_string(list_distinct(string_split(a.nome || b.nome, '')), '') AS used,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS letters
    FROM accounts a JOIN accounts b USING (cidade, estado)
    WHERE a.id_cliente < b.id_cliente AND abs(length(a.nome) - length(b.nome)) <= 2 AND levenshtein(a.nome, b.nome) <= 8
)
SELECT id_cliente_a, id_cliente_b,
       levenshtein(translate(one, used, letters), translate(other, used, letters))::INT AS distancia, mesmo_endereco
FROM pairs
WHERE distancia <= 2
