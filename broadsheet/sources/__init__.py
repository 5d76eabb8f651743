"""Where data comes from and goes to: site tables, folder trees, databases, snapshots and scratch space."""
