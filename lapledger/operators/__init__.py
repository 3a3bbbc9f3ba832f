"""Generic DataFrame operators with no racing-specific logic. All remain distributed under heavy key skew."""
