"""Pure DataFrame -> DataFrame steps of the lifecycle pipeline."""
