"""Vouchers, the journal and dimension objects."""
