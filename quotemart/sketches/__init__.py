"""Approximate queries on bounded-size sketches, where exact results would need a full shuffle or all-pairs join."""
