"""Statistics across all companies."""
