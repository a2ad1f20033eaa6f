"""Tests for the corpus operators. All texts, pages and URLs built here are synthetic."""
