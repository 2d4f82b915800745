"""DataFrame operators of a dictionary build."""
