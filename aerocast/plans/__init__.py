"""Jobs: each takes a session and a data folder, reads the landed tables and returns a DataFrame."""
