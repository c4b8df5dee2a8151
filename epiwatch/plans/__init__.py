"""Named queries: each reads the tables of one folder and composes operators into a result."""
