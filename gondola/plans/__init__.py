"""Load plans: the steps that move a feed through the raw, staging and production layers."""
