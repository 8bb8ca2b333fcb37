"""Entry points that modify the lake or the warehouse. Each is safe to rerun after an interruption."""
