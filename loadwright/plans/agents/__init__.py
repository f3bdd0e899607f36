"""Sales agent histories, snapshots and networks, built from landed messages that each carry a full record."""
