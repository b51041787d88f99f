"""Tests for the corpus operators. All texts, labels, vectors and chat turns built here are synthetic."""
