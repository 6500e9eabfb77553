"""Jobs and pipelines composed from the operators."""
