"""Writers: text exports and versioned tables."""
