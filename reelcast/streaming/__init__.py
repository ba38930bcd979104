"""Structured Streaming jobs that process the input tables incrementally as files arrive.

Each call processes all available files and then returns. Calling it again with the same `out`,
e.g. from a scheduler, resumes from the checkpoint, even after a crash.
"""
