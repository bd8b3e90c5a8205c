"""DataFrame building blocks shared by the jobs in ``shopframe.plans``."""
