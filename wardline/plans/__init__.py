"""End-to-end jobs: each reads a tables folder or a store and returns a DataFrame."""
