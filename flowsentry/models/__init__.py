"""Training, evaluation and explanation of tree classifiers on Spark."""
