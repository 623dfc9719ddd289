"""DataFrame operators: cleaning, numbering, history windows, alignment, targets,
profiling, consumption reports, evaluation and training."""
