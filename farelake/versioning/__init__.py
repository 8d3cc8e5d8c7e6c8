"""Table versioning: history, restores, clones and maintenance."""
