"""DataFrame operators: cleaning, diffing, aggregation, hierarchies, graphs, resolution, grids, events."""
