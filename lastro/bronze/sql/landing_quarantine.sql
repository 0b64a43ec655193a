SELECT arquivo, recebido_em, motivo, strlen(conteudo) AS tamanho FROM file_verdicts WHERE motivo IS NOT NULL
