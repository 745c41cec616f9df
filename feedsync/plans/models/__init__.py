"""Jobs that train models on historical notices."""
