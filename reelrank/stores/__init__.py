"""Persisted artifacts shared between jobs: stores, training sets, checkpoints and model bundles."""
