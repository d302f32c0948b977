"""County reference data: names, boundaries, adjacency and population."""
