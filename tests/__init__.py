"""Tests for the perkwise library."""
