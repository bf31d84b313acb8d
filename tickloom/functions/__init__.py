"""Column expressions. All of them are built-ins, and none depends on the time zone of the session."""
