"""DataFrame -> DataFrame operators: profiles, statistics, cleaning, roll-ups,
sampling, metrics, models and explanations."""
