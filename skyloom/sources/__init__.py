"""Inputs and outputs: landed snapshot files, run datasets and the replay archive."""
