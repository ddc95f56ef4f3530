"""Business logic for each layer as pure DataFrame transformations. Nothing here reads or writes a table."""
