WITH found AS (
    SELECT arquivo, recebido_em, entidade AS nivel, element FROM accepted_elements
    UNION ALL SELECT arquivo, recebido_em, 'raiz', document FROM file_verdicts WHERE motivo IS NULL
), known AS (
    SELECT entidade AS nivel, campo AS chave, true AS declared FROM declared_fields
    UNION SELECT 'raiz', entidade, true FROM declared_fields
)
SELECT nivel, chave, declared IS NOT NULL AS conhecida, count(*) AS ocorrencias,
       count(*) FILTER (json_type(element, '/' || chave) = 'NULL') AS nulos, count(DISTINCT arquivo) AS arquivos,
       min(recebido_em) AS primeira_vez, max(recebido_em) AS ultima_vez
FROM (SELECT *, unnest(json_keys(element)) AS chave FROM found) LEFT JOIN known USING (nivel, chave)
GROUP BY ALL
