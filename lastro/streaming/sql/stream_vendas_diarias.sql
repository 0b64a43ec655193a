-- The stream ends with the rows of the view.
SELECT * FROM vendas_diarias
