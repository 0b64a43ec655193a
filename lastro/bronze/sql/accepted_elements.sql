-- The elements of the files that are loaded.
SELECT * FROM landing_elements WHERE arquivo IN (SELECT arquivo FROM file_verdicts WHERE motivo IS NULL)
