"""Column expressions for payloads, timestamps and revenue, using only Spark built-ins."""
