"""Reports over the published product and store history."""
