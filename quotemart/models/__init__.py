"""Models trained on the fact table. Features are built in Spark; no collected data scales with the asset count."""
