"""Input readers, output writers and intermediate data on shared storage."""
