"""Test suite for noonhouse."""

import pytest

pytest.register_assert_rewrite("tests.compare")
