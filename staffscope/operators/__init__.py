"""DataFrame operators: roster, keys, model, waves, rates, profiling, statistics, measures, prediction."""
