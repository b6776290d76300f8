"""Predefined queries over a folder of landed tables, grouped by subject area.

Each takes `(spark, folder)` and returns a DataFrame with amounts in integer cents, debits positive. Queries
that write data also take `output`, which defaults to a session-scoped temporary folder. The accompanying
`.sql` files define the same results in plain SQL; see `definitions`.
"""
