"""Column-expression helpers: text normalisation and TF-IDF terms."""
