"""Jobs that consume logs incrementally and resume from checkpoints."""
