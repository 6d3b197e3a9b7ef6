"""DataFrame operators: preparation, profiling, classification, clustering, topics, evaluation."""
