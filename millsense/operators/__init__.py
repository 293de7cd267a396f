"""DataFrame -> DataFrame building blocks: audit, profile, split, metrics, forests, explanations."""
