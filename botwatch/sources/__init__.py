"""Sources: stored tables, the message topic and the landing folder."""
