"""Storage layer: tables persisted across runs and scratch tables used within a run."""
