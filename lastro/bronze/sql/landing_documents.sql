-- Each landing file with its parsed document, null if the file is ignored or no JSON.
-- DuckDB forgives trailing commas and keeps the first of repeated keys; the tests check those in Python.
SELECT *, CASE WHEN ends_with(arquivo, '.json') AND json_valid(conteudo) THEN conteudo::JSON END AS document
FROM landing_files
