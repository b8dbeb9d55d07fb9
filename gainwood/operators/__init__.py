"""DataFrame operators: preparation, statistics, trees, forests, metrics and profiles."""
