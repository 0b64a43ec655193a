"""The Silver layer: one clean, valid and current row per customer, product and transaction."""
