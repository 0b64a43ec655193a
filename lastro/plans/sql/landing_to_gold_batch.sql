-- The totals of every layer once the landing files have been loaded.
SELECT * FROM landed_layer_totals
