"""Test suite for martsmith."""

import pytest

pytest.register_assert_rewrite("tests.support")
