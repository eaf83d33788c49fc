"""Tests for the corpus operators. All texts, pages and records built by these tests are synthetic."""
