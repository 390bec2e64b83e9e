"""Tests for the farelake package."""
