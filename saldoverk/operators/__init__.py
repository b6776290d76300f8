"""DataFrame transformations. `book_id` is part of every key, so one job can process any number of books."""
