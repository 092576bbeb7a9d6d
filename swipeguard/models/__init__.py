"""Models trained on transactions and fraud verdicts."""
