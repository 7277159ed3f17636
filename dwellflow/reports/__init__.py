"""Reports over sightings and visits. Each report takes DataFrames and returns a DataFrame."""
