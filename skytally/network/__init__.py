"""Graph analyses of the airport route network."""
