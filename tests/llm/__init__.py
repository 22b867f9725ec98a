"""Tests for the corpus operators. All inline texts are synthetic test data."""
