"""File streams that process what has arrived and resume from a checkpoint."""
