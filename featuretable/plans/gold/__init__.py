"""Gold: the model-ready table with one row per facility."""
