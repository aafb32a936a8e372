"""End-to-end reports and the named jobs that run them over a table folder."""
