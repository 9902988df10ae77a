"""Quality filtering: operators are in ``rules``, per-language baselines in ``profiles``."""
