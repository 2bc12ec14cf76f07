"""Relational operators: document splitting, constraints, views and per-key state."""
