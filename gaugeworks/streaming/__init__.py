"""Structured Streaming jobs. All of them checkpoint their progress and handle replayed batches safely."""
