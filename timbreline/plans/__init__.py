"""Idempotent jobs that run the operators, write stored tables and report their results."""
