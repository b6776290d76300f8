"""Invoices, payments, customers and vendors."""
