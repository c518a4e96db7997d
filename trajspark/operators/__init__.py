"""DataFrame -> DataFrame operators: cell location, ordinals, blocks, trajectories."""
