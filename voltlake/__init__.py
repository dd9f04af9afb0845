"""A bronze, silver and gold warehouse for electric-vehicle registrations and charging stations."""
