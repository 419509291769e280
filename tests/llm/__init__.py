"""Tests for the corpus operators. All texts, pages and conversations here are synthetic."""
