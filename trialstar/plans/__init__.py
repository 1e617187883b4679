"""Jobs of the pipeline: normalization, marts, checks, history and analytics."""
