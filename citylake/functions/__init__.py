"""Column expressions and the per-page reading helpers used inside tasks."""
