"""File exports for external consumers."""
