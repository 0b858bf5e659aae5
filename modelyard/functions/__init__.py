"""Column expressions and small per-value decoders used inside Spark tasks."""
