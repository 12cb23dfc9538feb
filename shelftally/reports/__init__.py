"""Read-only reports on counts, book stock, the catalogue and the review process."""
