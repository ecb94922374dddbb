"""DataFrame-to-DataFrame steps: encoding, ordering, vocabulary learning, batching, models."""
