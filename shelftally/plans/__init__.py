"""The nightly job and its steps: loads, merges, the discrepancy report and its export."""
