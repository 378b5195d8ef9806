"""Column-level helpers: JSON extraction, time conversion and guarded arithmetic."""
