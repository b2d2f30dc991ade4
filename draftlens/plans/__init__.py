"""The pipeline's jobs: one function per table produced, each a lazy plan."""
