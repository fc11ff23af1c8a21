"""Shared test utilities: synthetic tables, brute-force implementations and comparison helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.expected", "tests.support.laws")
