"""Jobs and ready-made queries over the landed tables."""
