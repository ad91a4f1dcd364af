"""The named jobs: each takes a session and the folder holding the archived
topics and tables, and returns its result as a DataFrame."""
