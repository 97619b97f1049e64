"""Column expressions: decoding, field extraction, batch stamps and JSON bodies."""
