"""DataFrame operators: checking categories, counts, ordering, sketches, versions."""
