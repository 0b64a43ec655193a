"""Readers for the shop's source data, and idempotent table writers that make interrupted jobs safe to rerun."""
