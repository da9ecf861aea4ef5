"""DataFrame transformations, from general building blocks to complete reports."""
