"""Ledger maintenance, and reporting on which rows are pending and why."""
