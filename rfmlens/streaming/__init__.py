"""Incremental maintenance of the fact, payment, customer, trend and score tables from streams."""
