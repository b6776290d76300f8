"""Models trained on the books. Models that grow with the number of books are stored as tables and applied via joins."""
