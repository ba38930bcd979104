"""Tests for the reelcast library."""
