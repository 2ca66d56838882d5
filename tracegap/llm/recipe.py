"""Production parameters shared by the queries and the corpus pipeline."""

SIMHASH_PARAMS = {"shingle_words": 4, "radius": 4}
DECONTAMINATION_PARAMS = {"window": 13, "min_percent": 5}

# Weights assigned round-robin to the sources, sorted by name.
WEIGHT_CYCLE = (3, 1, 2)
MIX_PARAMS = {"budget": 1.5, "max_rate": 2}

NUM_SHARDS = 40

# Spark config key for the secret used to generate PII surrogates.
SURROGATE_KEY_SETTING = "spark.tracegap.surrogates.secret"
