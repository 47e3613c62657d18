"""Query plan building blocks that scale to very large tables and skewed keys."""
