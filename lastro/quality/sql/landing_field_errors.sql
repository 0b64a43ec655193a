SELECT * FROM field_faults
WHERE arquivo IN (SELECT arquivo FROM file_verdicts WHERE motivo IN ('campo_obrigatorio', 'tipo_invalido'))
