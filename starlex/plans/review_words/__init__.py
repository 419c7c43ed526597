"""Text analysis queries over reviews."""
