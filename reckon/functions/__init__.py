"""Column-level rules (Spark ``Column`` expressions, no Python per row)."""
