-- The known fields that are missing, null or of a wrong type.
SELECT arquivo, entidade, posicao, campo, CASE
    WHEN found IS NULL THEN CASE WHEN required THEN 'ausente' END
    WHEN found = 'NULL' THEN CASE WHEN required THEN 'nulo' END
    WHEN found IN ('OBJECT', 'ARRAY') OR (CASE kind
        WHEN 'text' THEN true
        WHEN 'bigint' THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'double' THEN regexp_full_match(text, '-?\d+(\.\d+)?([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE))
        WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
        ELSE regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
             AND try_cast(text AS TIMESTAMP) IS NOT NULL
    END) IS NOT TRUE THEN 'tipo'
END AS erro
FROM (
    SELECT *, json_type(element, '$.' || campo) AS found, element ->> ('$.' || campo) AS text
    FROM landing_elements JOIN declared_fields USING (entidade)
)
WHERE erro IS NOT NULL
