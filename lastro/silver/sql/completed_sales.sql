-- The transactions that count as sales.
SELECT * FROM current_transactions WHERE status = 'completed'
