"""SIE document sections and validation checks."""
