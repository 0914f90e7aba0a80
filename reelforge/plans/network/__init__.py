"""Graph analysis jobs on the network of people and titles."""
