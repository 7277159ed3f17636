"""Models trained on sightings and visits."""
