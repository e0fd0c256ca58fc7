"""Relational building blocks shared by the jobs: latest value per key, top-k,
quarantine splits and running totals."""
