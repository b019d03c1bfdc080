"""DataFrame -> DataFrame building blocks for the jobs in ``vitrine.plans``."""
