"""Named jobs: each reads the tables in a folder and returns one DataFrame."""
