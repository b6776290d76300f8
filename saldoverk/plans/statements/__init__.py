"""Balance sheets, profit and loss statements, and derived reports."""
