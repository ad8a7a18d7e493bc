"""Tests for clickstrata."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
