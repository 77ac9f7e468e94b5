"""Column builders: per-row rules expressed as native Spark expressions."""
