"""Preparing text for language-model training: cleaning, de-duplication, filtering,
scoring, mixing and sharding of document collections."""
