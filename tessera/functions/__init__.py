"""Column expressions: text, dates and zones, JSON messages, registered UDFs."""
