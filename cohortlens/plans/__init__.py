"""Whole jobs: each reads the ticket tables, runs operators and writes or returns results."""
