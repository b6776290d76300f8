"""Output sinks for ordered files and incrementally updated tables."""
