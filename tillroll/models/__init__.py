"""Models trained on the transaction history, with their holdout metrics."""
