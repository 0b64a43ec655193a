-- The newest version of each transaction, with its load time and its UTC day and month.
SELECT * FROM transaction_versions
QUALIFY carregado_em = max(carregado_em) OVER (PARTITION BY id_transacao)
