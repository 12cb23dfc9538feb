"""Models trained on stocktake data to prioritize counts and reviews."""
