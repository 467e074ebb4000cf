"""Structured Streaming jobs. Each keeps a checkpoint, so a stopped job resumes
where it left off without losing or repeating input."""
