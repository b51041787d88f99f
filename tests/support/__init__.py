"""Test helpers: small shop datasets and naive reference implementations that compute each job's expected output."""
