"""Value added tax (VAT) queries."""
