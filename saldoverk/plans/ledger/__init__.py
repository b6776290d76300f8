"""Postings, invoice matches and the ledger."""
