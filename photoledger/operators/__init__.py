"""Reusable DataFrame operators: relational building blocks, the HTML and image-byte passes,
merges into the stored tables, and graph components."""
