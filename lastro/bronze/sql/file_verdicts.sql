-- Each landing file with the reason to reject it, if any.
SELECT *, CASE
    WHEN NOT ends_with(arquivo, '.json') THEN NULL
    WHEN document IS NULL THEN 'json_invalido'
    WHEN (json_type(document, '$.clientes') = 'ARRAY' AND json_type(document, '$.produtos') = 'ARRAY'
          AND json_type(document, '$.transacoes') = 'ARRAY') IS NOT TRUE
      OR arquivo IN (SELECT arquivo FROM landing_elements WHERE json_type(element) IS DISTINCT FROM 'OBJECT')
        THEN 'estrutura_invalida'
    WHEN arquivo IN (SELECT arquivo FROM field_faults WHERE erro != 'tipo') THEN 'campo_obrigatorio'
    WHEN arquivo IN (SELECT arquivo FROM field_faults) THEN 'tipo_invalido'
END AS motivo
FROM landing_documents
