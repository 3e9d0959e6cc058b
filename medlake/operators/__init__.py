"""Reusable relational building blocks: joins, groupings, filters, orderings."""
