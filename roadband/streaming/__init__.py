"""Structured Streaming jobs. Each stores its checkpoint and outputs in one directory and resumes from it on restart."""
